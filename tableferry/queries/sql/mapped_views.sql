-- uses: checked_mapping
SELECT DISTINCT object_name AS view_name
FROM checked_mapping
WHERE table_type = 'VIEW' AND object_name IS NOT NULL

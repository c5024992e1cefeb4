-- uses: listed_objects, current_calls
WITH earlier AS (
    SELECT db_name, table_name, max([table_type, table_location, table_provider]) AS was
    FROM scan_inventory
    WHERE error = '' AND db_name <> ''
    GROUP BY ALL
), scanned AS (
    SELECT db_name, table_name, [table_type, table_location, table_provider] AS seen
    FROM current_calls JOIN listed_objects USING (db_name, table_name)
)
SELECT db_name, table_name,
    coalesce(seen, was)[1] AS table_type,
    coalesce(seen, was)[2] AS table_location,
    coalesce(seen, was)[3] AS table_provider,
    CASE WHEN was IS NULL THEN 'INSERTED'
        WHEN seen = was THEN 'UNCHANGED'
        WHEN seen <> was THEN 'UPDATED'
        WHEN object_name IS NOT NULL THEN 'STALE'
        ELSE 'DROPPED' END AS change
FROM (SELECT * FROM earlier FULL JOIN scanned USING (db_name, table_name))
LEFT JOIN listed_objects USING (db_name, table_name)

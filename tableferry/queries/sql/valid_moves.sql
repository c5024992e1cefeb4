-- uses: checked_mapping
SELECT * FROM checked_mapping WHERE reason IS NULL

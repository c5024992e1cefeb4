-- uses: checked_mapping
SELECT source_catalog, source_database, source_table,
    target_catalog, target_database, target_table, reason
FROM checked_mapping
WHERE reason IS NOT NULL

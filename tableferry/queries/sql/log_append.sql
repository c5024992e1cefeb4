-- uses: checked_mapping, next_batch_id
SELECT * EXCLUDE (execution_time) FROM migration_log
UNION ALL
SELECT concat_ws('.', source_catalog, source_database, source_table),
    concat_ws('.', target_catalog, target_database, target_table),
    table_location, table_type, table_provider, '', 'ERROR', 'Invalid mapping row: ' || reason,
    true, (SELECT batch_id FROM next_batch_id)
FROM checked_mapping
WHERE reason IS NOT NULL

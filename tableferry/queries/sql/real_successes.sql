-- The log rows of successful real attempts, with their names in lower case.
SELECT * REPLACE (lower(source_table) AS source_table, lower(target_table) AS target_table)
FROM migration_log
WHERE NOT dry_run AND status = 'SUCCESS'

-- One row per target and real run.
SELECT lower(target_table) AS target, execution_time, bool_and(status = 'SUCCESS') AS succeeded
FROM migration_log
WHERE NOT dry_run
GROUP BY ALL

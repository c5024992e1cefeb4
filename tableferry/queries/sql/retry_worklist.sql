-- uses: valid_moves
WITH tried AS (
    SELECT lower(source_table) AS source_name, lower(target_table) AS target_name, execution_time,
        bool_and(status = 'SUCCESS') AS succeeded
    FROM migration_log
    WHERE NOT dry_run
    GROUP BY ALL
)
SELECT source_name, target_name, action,
    CASE WHEN count(execution_time) = 0 THEN 'NEVER_TRIED' WHEN bool_or(succeeded) THEN 'REGRESSED'
        ELSE 'FAILED' END AS reason,
    count(execution_time) AS attempts,
    max(execution_time) AS last_attempt
FROM (SELECT DISTINCT source_name, target_name, action FROM valid_moves)
LEFT JOIN tried USING (source_name, target_name)
WHERE action NOT IN ('UNROUTED', 'UNSUPPORTED')
GROUP BY source_name, target_name, action
HAVING arg_max(succeeded, execution_time) IS NOT TRUE

-- uses: real_attempts
SELECT status AS dry_status,
    CASE WHEN succeeded THEN 'SUCCEEDED' WHEN NOT succeeded THEN 'FAILED' ELSE 'NOT_RUN' END
        AS outcome,
    count(*) AS assessments,
    avg(epoch_us(r.execution_time) - epoch_us(d.execution_time)) / 3600e6 AS mean_wait_hours
FROM (
    SELECT DISTINCT lower(target_table) AS target, execution_time, status
    FROM migration_log
    WHERE dry_run
) d
ASOF LEFT JOIN real_attempts r ON r.target = d.target AND d.execution_time < r.execution_time
GROUP BY ALL

-- uses: real_attempts
SELECT target AS target_table, min(execution_time) AS started_at,
    max(execution_time) AS last_failed_at, count(*) AS attempts, recovered_at, is_regression
FROM (
    SELECT *,
        (
            SELECT min(execution_time) FROM real_attempts s
            WHERE s.succeeded AND s.target = f.target AND s.execution_time > f.execution_time
        ) AS recovered_at,
        EXISTS (
            SELECT 1 FROM real_attempts s
            WHERE s.succeeded AND s.target = f.target AND s.execution_time < f.execution_time
        ) AS is_regression
    FROM real_attempts f
    WHERE NOT succeeded
)
GROUP BY ALL

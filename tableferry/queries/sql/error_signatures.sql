-- uses: real_successes
WITH per_target AS (
    SELECT status, lower(target_table) AS target,
        regexp_replace(
            split_part(coalesce(description, ''), chr(10), 1), '[^ ]*[0-9./][^ ]*', '#', 'g'
        ) AS signature,
        count(*) AS row_count, min(execution_time) AS first_at, max(execution_time) AS last_at
    FROM (SELECT DISTINCT * FROM migration_log)
    WHERE status NOT IN ('SUCCESS', 'DRY_RUN', '')
    GROUP BY ALL
)
SELECT status, signature, sum(row_count)::BIGINT AS failures, count(*) AS targets,
    count(*) FILTER (NOT EXISTS (
        SELECT 1 FROM real_successes WHERE target_table = target AND execution_time > last_at
    )) AS open_targets,
    min(first_at) AS first_seen, max(last_at) AS last_seen
FROM per_target
GROUP BY status, signature

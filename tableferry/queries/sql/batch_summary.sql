SELECT batch_id,
    count(DISTINCT execution_time) AS runs,
    min(execution_time) AS started_at,
    bool_or(NOT dry_run) AS has_real,
    count(*) AS log_rows,
    count(*) - count(DISTINCT whole) AS repeated_rows,
    count(DISTINCT lower(target_table)) AS targets,
    count(DISTINCT whole) FILTER (status IN ('SUCCESS', 'DRY_RUN')) AS passed,
    count(DISTINCT whole) FILTER (status = '') AS unassessed,
    count(DISTINCT whole) FILTER (status NOT IN ('SUCCESS', 'DRY_RUN', '')) AS failed
FROM migration_log whole
GROUP BY batch_id

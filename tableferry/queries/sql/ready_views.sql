-- uses: view_targets, view_body, view_dependencies, real_successes
SELECT view_name, count(dependency) AS dependencies, count(waiting) AS waiting_for,
    min(waiting) AS first_waiting, count(waiting) = 0 AS is_ready
FROM (
    SELECT view_name, dependency,
        if(
            'hive_metastore.' || dependency IN (SELECT source_table FROM real_successes),
            NULL,
            dependency
        ) AS waiting
    FROM view_targets JOIN view_body USING (view_name) LEFT JOIN view_dependencies USING (view_name)
    WHERE body IS NOT NULL
        AND 'hive_metastore.' || view_name NOT IN (SELECT source_table FROM real_successes)
)
GROUP BY view_name

-- uses: view_dependencies, view_targets, view_reference_check
WITH RECURSIVE walks(view_name, blocker, steps) USING KEY (view_name, blocker) AS (
    SELECT view_name, dependency, 1 FROM view_reference_check
    WHERE finding IN ('MISSING', 'UNMAPPED', 'NOT_MOVED')
    UNION ALL
    SELECT DISTINCT d.view_name, w.blocker, w.steps + 1
    FROM walks w JOIN view_dependencies d ON d.dependency = w.view_name
    SEMI JOIN view_targets t ON t.view_name = d.view_name
    ANTI JOIN recurring.walks k ON k.view_name = d.view_name AND k.blocker = w.blocker
)
SELECT view_name, count(*) AS blockers, min(steps) AS distance,
    first(blocker ORDER BY steps, blocker) AS nearest_blocker
FROM walks
GROUP BY view_name

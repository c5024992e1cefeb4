-- Every view with everything that it reaches, and the fewest edges to it.
-- uses: view_dependencies
WITH RECURSIVE walks(view_name, reached, distance) USING KEY (view_name, reached) AS (
    SELECT view_name, dependency, 1 FROM view_dependencies
    UNION ALL
    SELECT DISTINCT w.view_name, d.dependency, w.distance + 1
    FROM walks w JOIN view_dependencies d ON d.view_name = w.reached
    ANTI JOIN recurring.walks k ON k.view_name = w.view_name AND k.reached = d.dependency
)
SELECT * FROM walks

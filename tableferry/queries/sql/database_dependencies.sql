-- uses: view_dependencies
WITH pairs AS (
    SELECT split_part(view_name, '.', 1) AS view_database,
        split_part(dependency, '.', 1) AS read_database,
        count(*) AS reference_count,
        count(DISTINCT view_name) AS view_count,
        count(DISTINCT dependency) AS object_count
    FROM view_dependencies
    WHERE view_database <> read_database
    GROUP BY ALL
)
SELECT *, EXISTS (
    SELECT 1 FROM pairs b
    WHERE b.view_database = a.read_database AND b.read_database = a.view_database
) AS is_mutual
FROM pairs a

-- uses: checked_mapping
WITH paths AS (
    SELECT rtrim(table_location, '/') AS path, count(DISTINCT source_name) AS sources
    FROM checked_mapping
    WHERE in_place AND source_name IS NOT NULL AND rtrim(table_location, '/') <> ''
    GROUP BY ALL
)
SELECT * FROM (
    SELECT path, sources,
        (SELECT count(*) FROM paths b WHERE starts_with(b.path, a.path || '/')) AS enclosed_paths,
        (SELECT max(b.path) FROM paths b WHERE starts_with(a.path, b.path || '/')) AS parent_path
    FROM paths a
)
WHERE sources > 1 OR enclosed_paths > 0 OR parent_path IS NOT NULL

-- uses: route_external
WITH roots AS (
    SELECT *, rtrim(root_url, '/') AS folder FROM storage_roots
), locations AS (
    SELECT table_location, rtrim(table_location, '/') AS url, count(*) AS mapping_rows
    FROM route_external
    WHERE table_location <> ''
    GROUP BY ALL
), resolved AS (
    SELECT *, coalesce((
        SELECT rtrim(points_to, '/') || substr(url, length(folder) + 1) FROM roots
        WHERE root_kind = 'MOUNT' AND points_to IS NOT NULL
            AND starts_with(url || '/', folder || '/')
        ORDER BY length(folder) DESC, root_url LIMIT 1
    ), url) AS resolved_url
    FROM locations
), covered AS (
    SELECT *, (
        SELECT root_url FROM roots
        WHERE root_kind = 'REGISTERED' AND starts_with(resolved_url || '/', folder || '/')
        ORDER BY length(folder) DESC, root_url LIMIT 1
    ) AS registered_root
    FROM resolved
)
SELECT table_location, resolved_url, registered_root,
    CASE WHEN registered_root IS NOT NULL THEN 'COVERED'
        WHEN resolved_url LIKE 'dbfs:/mnt%' THEN 'UNKNOWN_MOUNT'
        ELSE 'UNREGISTERED' END AS finding,
    mapping_rows
FROM covered

-- uses: view_paths
SELECT reached AS object_name,
    count(*) FILTER (distance = 1) AS direct_views,
    count(*) AS all_views,
    count(DISTINCT split_part(view_name, '.', 1)) AS database_count,
    max(distance) AS max_distance
FROM view_paths
WHERE view_name <> reached
GROUP BY reached

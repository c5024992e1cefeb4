-- uses: view_paths
SELECT view_name, reached AS base_table, distance
FROM view_paths
WHERE reached NOT IN (SELECT view_name FROM view_defs)

-- uses: valid_moves
SELECT object_name AS view_name,
    arg_min(new_catalog, m.target_name) AS target_catalog,
    min(m.target_name) AS target_name,
    count(DISTINCT m.target_name) AS candidates,
    arg_min(new_object, m.target_name) <> object_name AS is_renamed
FROM valid_moves m
WHERE table_type = 'VIEW'
GROUP BY object_name

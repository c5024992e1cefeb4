-- uses: view_paths, view_targets, valid_moves, listed_objects
SELECT reached AS object_name, count(*) AS needed_by, min(distance) AS distance,
    reached IN (SELECT object_name FROM listed_objects) AS is_listed
FROM view_paths SEMI JOIN view_targets USING (view_name)
WHERE reached NOT IN (SELECT object_name FROM valid_moves)
GROUP BY reached

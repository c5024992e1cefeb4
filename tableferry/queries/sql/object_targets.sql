-- The name that stands for each object in scope after the move, and whether it really moves.
-- uses: valid_moves, view_targets
SELECT object_name, coalesce(min(v.target_name), min(m.target_name)) AS new_name,
    bool_or(action NOT IN ('UNSUPPORTED', 'UNROUTED')) AS is_moved
FROM valid_moves m LEFT JOIN view_targets v ON v.view_name = m.object_name
GROUP BY object_name

-- uses: mapped_view_edges
WITH RECURSIVE reach(view_name, reached) AS (
    SELECT * FROM mapped_view_edges
    UNION
    SELECT r.view_name, e.dependency
    FROM reach r JOIN mapped_view_edges e ON e.view_name = r.reached
), members AS (
    SELECT a.view_name, min(a.reached) AS cycle_id
    FROM reach a JOIN reach b ON b.view_name = a.reached AND b.reached = a.view_name
    GROUP BY a.view_name
)
SELECT view_name, 'ON_CYCLE' AS state, cycle_id FROM members
UNION ALL
SELECT r.view_name, 'BLOCKED', min(cycle_id)
FROM reach r JOIN members m ON m.view_name = r.reached
WHERE r.view_name NOT IN (SELECT view_name FROM members)
GROUP BY r.view_name

-- uses: mapped_views, mapped_view_edges, view_cycles
WITH RECURSIVE sound AS (
    SELECT view_name FROM mapped_views EXCEPT SELECT view_name FROM view_cycles
), heights(view_name, height) AS (
    SELECT view_name, 0 FROM sound
    UNION
    SELECT e.view_name, height + 1
    FROM heights h JOIN mapped_view_edges e ON e.dependency = h.view_name
    WHERE e.view_name IN (FROM sound)
)
SELECT view_name, max(height) AS level FROM heights GROUP BY view_name

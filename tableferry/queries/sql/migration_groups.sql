-- uses: view_dependencies, listed_objects
WITH RECURSIVE edges AS (
    SELECT view_name AS a, dependency AS b FROM view_dependencies
    WHERE view_name IN (SELECT object_name FROM listed_objects)
        AND dependency IN (SELECT object_name FROM listed_objects)
), links AS (
    SELECT a, b FROM edges UNION SELECT b, a FROM edges
), least_seen(object_name, group_name) USING KEY (object_name) AS (
    SELECT object_name, object_name FROM listed_objects
    UNION ALL
    SELECT b, min(s.group_name)
    FROM least_seen s JOIN links ON a = s.object_name
    JOIN recurring.least_seen k ON k.object_name = b
    WHERE s.group_name < k.group_name
    GROUP BY b
)
SELECT *, count(*) OVER (PARTITION BY group_name) AS group_size FROM least_seen

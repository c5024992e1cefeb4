-- Each distinct payload row, with how often the source and the copy hold it.
SELECT * EXCLUDE (is_source),
    count(*) FILTER (is_source) AS in_source, count(*) FILTER (NOT is_source) AS in_target
FROM (SELECT *, true AS is_source FROM payload_rows UNION ALL SELECT *, false FROM payload_copy)
GROUP BY ALL

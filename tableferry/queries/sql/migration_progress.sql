-- uses: valid_moves, real_successes
WITH targets AS (
    SELECT new_catalog, target_name, make_timestamp(epoch_us(min(execution_time)))::DATE AS moved_on
    FROM valid_moves LEFT JOIN real_successes s ON s.target_table = target_name
    GROUP BY ALL
)
SELECT new_catalog AS target_catalog, day,
    count(*) FILTER (moved_on = day) AS migrated,
    count(*) FILTER (moved_on <= day) AS migrated_total,
    count(*) - migrated_total AS remaining
FROM targets
JOIN (SELECT DISTINCT new_catalog, moved_on AS day FROM targets) USING (new_catalog)
WHERE day IS NOT NULL
GROUP BY new_catalog, day

-- uses: copy_verification
SELECT v.object_name, v.site,
    CASE WHEN target_rows = 0 THEN 'ADDED' WHEN source_rows = 0 THEN 'REMOVED'
        WHEN is_equal THEN 'KEPT' ELSE 'REWRITTEN' END AS change,
    source_rows AS row_count,
    sum(amount) AS amount_sum
FROM copy_verification v
LEFT JOIN payload_rows p ON p.object_name = v.object_name AND coalesce(p.site, '') = v.site
GROUP BY ALL

-- uses: row_holdings
SELECT object_name, record_id,
    CASE WHEN sum(in_target) = 0 THEN 'MISSING' WHEN sum(in_source) = 0 THEN 'EXTRA'
        WHEN sum(in_source) = 1 AND sum(in_target) = 1 THEN 'CHANGED'
        ELSE 'MULTIPLE' END AS difference,
    sum(in_source)::BIGINT AS source_rows,
    sum(in_target)::BIGINT AS target_rows,
    if(difference = 'CHANGED', concat_ws(
        ',',
        if(count(DISTINCT [account_id]) > 1, 'account_id', NULL),
        if(count(DISTINCT [amount]) > 1, 'amount', NULL),
        if(count(DISTINCT [booked_at]) > 1, 'booked_at', NULL),
        if(count(DISTINCT [note]) > 1, 'note', NULL),
        if(count(DISTINCT [origin]) > 1, 'origin', NULL),
        if(count(DISTINCT [site]) > 1, 'site', NULL),
        if(count(DISTINCT [tags]) > 1, 'tags', NULL),
        if(count(DISTINCT [weight]) > 1, 'weight', NULL)
    ), '') AS changed_columns
FROM row_holdings
WHERE record_id IS NOT NULL
GROUP BY object_name, record_id
HAVING bool_or(in_source <> in_target)

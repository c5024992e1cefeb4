-- uses: row_holdings
SELECT object_name, site, sum(held)::BIGINT AS source_rows, sum(copied)::BIGINT AS target_rows,
    sum(greatest(held - copied, 0))::BIGINT AS missing_rows,
    sum(greatest(copied - held, 0))::BIGINT AS extra_rows,
    bool_and(held = copied) AS is_equal
FROM (
    SELECT * EXCLUDE (in_source, in_target), sum(in_source) AS held, sum(in_target) AS copied
    FROM (SELECT * REPLACE (coalesce(site, '') AS site) FROM row_holdings)
    GROUP BY ALL
)
GROUP BY object_name, site

-- The figures that approx_copy_check estimates.
-- uses: row_holdings
SELECT object_name, sum(in_source)::BIGINT AS source_rows, sum(in_target)::BIGINT AS target_rows,
    count(*) FILTER (in_source > 0) AS source_distinct,
    count(*) FILTER (in_target > 0) AS target_distinct,
    count(*) FILTER (in_source > 0 AND in_target > 0) / count(*) AS similarity
FROM row_holdings
GROUP BY object_name

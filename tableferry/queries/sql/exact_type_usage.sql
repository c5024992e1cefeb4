-- The figures that approx_type_usage estimates.
-- uses: call_lines
SELECT lower(regexp_extract(coalesce(data_type, ''), '^[^(<]*')) AS type_family,
    count(DISTINCT (db_name, table_name)) AS objects,
    count(DISTINCT db_name) AS database_count,
    count(DISTINCT lower(col_name)) AS name_count
FROM call_lines
WHERE break_at IS NULL OR ordinal < break_at
GROUP BY ALL

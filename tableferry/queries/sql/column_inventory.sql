-- uses: call_lines, current_calls
WITH lines AS (
    SELECT * FROM call_lines SEMI JOIN current_calls USING (db_name, table_name, described_at)
)
SELECT db_name, table_name,
    (row_number() OVER (PARTITION BY db_name, table_name ORDER BY ordinal) - 1)::INT
        AS column_position,
    col_name AS column_name, data_type, col_comment,
    EXISTS (
        SELECT 1 FROM lines p
        WHERE p.db_name = c.db_name AND p.table_name = c.table_name AND p.col_name = c.col_name
            AND p.ordinal > p.partitions_at AND p.ordinal < p.marker_at
    ) AS is_partition
FROM lines c
WHERE ordinal < break_at

-- uses: call_lines, calls
WITH pairs AS (
    SELECT db_name, table_name, described_at,
        lag(described_at) OVER (PARTITION BY db_name, table_name ORDER BY described_at)
            AS earlier_at
    FROM calls
    WHERE is_complete
    QUALIFY earlier_at IS NOT NULL
), typed AS (
    SELECT db_name, table_name, described_at AS seen_at, lower(col_name) AS column_name,
        arg_min(lower(coalesce(data_type, '')), ordinal) AS column_type
    FROM call_lines
    WHERE ordinal < break_at
    GROUP BY ALL
), sides AS (
    SELECT db_name, table_name, described_at, column_name,
        max(column_type) FILTER (seen_at = earlier_at) AS old_type,
        max(column_type) FILTER (seen_at = described_at) AS new_type
    FROM pairs JOIN typed USING (db_name, table_name)
    GROUP BY ALL
)
SELECT db_name, table_name, described_at, column_name,
    CASE WHEN old_type IS NULL THEN 'ADDED' WHEN new_type IS NULL THEN 'DROPPED'
        ELSE 'RETYPED' END AS change,
    old_type, new_type
FROM sides
WHERE old_type IS DISTINCT FROM new_type

-- The distinct description lines, each with the layout and error of its call.
SELECT *,
    min(ordinal) FILTER (col_name = '# Detailed Table Information') OVER one_call AS marker_at,
    min(ordinal) FILTER (col_name = '# Partition Information') OVER one_call AS partitions_at,
    min(ordinal) FILTER (coalesce(col_name, '') = '' OR col_name LIKE '#%') OVER one_call
        AS break_at,
    max(nullif(error, '')) OVER one_call AS call_error
FROM (SELECT DISTINCT * FROM describe_rows)
WINDOW one_call AS (PARTITION BY db_name, table_name, described_at)

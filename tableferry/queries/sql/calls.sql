-- One row per call, with the last value of each detail.
-- uses: call_lines
SELECT db_name, table_name, described_at, call_error,
    marker_at IS NOT NULL AND call_error IS NULL AS is_complete,
    coalesce(arg_max(detail, ordinal) FILTER (detail_key = 'Database'), '') AS reported_database,
    coalesce(arg_max(detail, ordinal) FILTER (detail_key = 'Table'), '') AS reported_table,
    coalesce(arg_max(detail, ordinal) FILTER (detail_key = 'Type'), '') AS table_type,
    coalesce(arg_max(detail, ordinal) FILTER (detail_key = 'Location'), '') AS table_location,
    coalesce(arg_max(detail, ordinal) FILTER (detail_key = 'Provider'), '') AS table_provider,
    coalesce(arg_max(detail, ordinal) FILTER (detail_key = 'Statistics'), '') AS size_text
FROM (
    SELECT *, coalesce(data_type, '') AS detail,
        CASE WHEN marker_at IS NULL OR ordinal > marker_at THEN col_name END AS detail_key
    FROM call_lines
)
GROUP BY ALL

-- uses: calls
SELECT full_name, described_at,
    if(failed, '', reported_database) AS db_name,
    if(failed, full_name, reported_table) AS table_name,
    if(failed, '', table_type) AS table_type,
    if(failed, '', table_location) AS table_location,
    if(failed, '', table_provider) AS table_provider,
    coalesce(replace(call_error, '''', '\'''), '') AS error
FROM (
    SELECT *, call_error IS NOT NULL AS failed,
        'hive_metastore.' || db_name || '.' || table_name AS full_name
    FROM calls
)

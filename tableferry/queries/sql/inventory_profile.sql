-- uses: current_calls
SELECT coalesce(kind, '(all)') AS table_type,
    coalesce(provider, '(all)') AS table_provider,
    coalesce(scheme, '(all)') AS storage,
    count(*) AS objects,
    count(DISTINCT db_name) AS database_count,
    count(size_bytes) AS sized_objects,
    coalesce(sum(size_bytes), 0)::DECIMAL(38, 0) AS total_bytes
FROM (
    SELECT db_name, size_bytes, table_type AS kind, lower(table_provider) AS provider,
        lower(regexp_extract(table_location, '^([^:]*):', 1)) AS scheme
    FROM current_calls
)
GROUP BY CUBE (kind, provider, scheme)
HAVING count(*) > 0

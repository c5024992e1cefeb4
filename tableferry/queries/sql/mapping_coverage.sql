-- uses: checked_mapping, listed_objects, current_calls
WITH mapped AS (
    SELECT db_name, table_name, count(*) AS row_count,
        CASE WHEN count(described_at) = 0 THEN 'UNVERIFIED'
            WHEN bool_or(coalesce(m.table_type, '') <> c.table_type) THEN 'TYPE_DIFFERS'
            WHEN bool_or(lower(coalesce(m.table_provider, '')) <> lower(c.table_provider))
                THEN 'PROVIDER_DIFFERS'
            WHEN bool_or(rtrim(coalesce(m.table_location, ''), '/') <> rtrim(c.table_location, '/'))
                THEN 'LOCATION_DIFFERS'
            ELSE 'OK' END AS comparison
    FROM checked_mapping m LEFT JOIN current_calls c USING (db_name, table_name)
    WHERE object_name IS NOT NULL
    GROUP BY db_name, table_name
)
SELECT db_name, table_name,
    CASE WHEN row_count IS NULL THEN 'UNMAPPED' WHEN object_name IS NULL THEN 'GONE'
        ELSE comparison END AS finding,
    coalesce(row_count, 0) AS mapping_rows
FROM mapped FULL JOIN listed_objects USING (db_name, table_name)

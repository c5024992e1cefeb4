-- Every mapping row with its cleaned names, its action and phase, and why it is invalid, if it is.
WITH cleaned AS (
    SELECT *,
        nullif(lower(trim(source_catalog, ' ')), '') AS old_catalog,
        nullif(lower(trim(source_database, ' ')), '') AS db_name,
        nullif(lower(trim(source_table, ' ')), '') AS table_name,
        nullif(lower(trim(target_catalog, ' ')), '') AS new_catalog,
        nullif(lower(trim(target_database, ' ')), '') || '.'
            || nullif(lower(trim(target_table, ' ')), '') AS new_object,
        db_name || '.' || table_name AS object_name,
        old_catalog || '.' || object_name AS source_name,
        new_catalog || '.' || new_object AS target_name,
        table_type = 'EXTERNAL' OR table_location LIKE 'dbfs:/mnt%'
            OR table_location LIKE 'abfss://%' AS in_place,
        CASE WHEN table_type = 'VIEW' THEN 'CREATE_VIEW'
            WHEN in_place THEN if(table_provider = 'hive', 'RECREATE', 'REGISTER')
            WHEN table_type = 'MANAGED' AND table_location IS NOT NULL
                THEN if(lower(table_provider) = 'delta', 'COPY', 'UNSUPPORTED')
            ELSE 'UNROUTED' END AS action,
        CASE WHEN new_catalog = 'hive_metastore' THEN 'RESERVED_TARGET'
            WHEN lower(trim(target_catalog, ' ')) = lower(trim(source_catalog, ' '))
                THEN 'SAME_CATALOG'
            WHEN source_name IS NULL OR target_name IS NULL THEN 'MISSING_NAME' END AS fault
    FROM table_mapping
)
SELECT *,
    CASE WHEN action = 'CREATE_VIEW' THEN 3 WHEN action = 'UNROUTED' THEN 0 WHEN in_place THEN 1
        ELSE 2 END AS phase,
    CASE WHEN fault IS NOT NULL THEN fault
        WHEN count(DISTINCT source_name) OVER (PARTITION BY fault, target_name) > 1
            THEN 'DUPLICATE_TARGET' END AS reason
FROM cleaned

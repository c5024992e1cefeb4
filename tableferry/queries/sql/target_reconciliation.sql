-- uses: real_successes
WITH logged AS (
    SELECT target_table AS target_name, coalesce(table_location, '') AS logged_location,
        CASE WHEN table_type = 'VIEW' THEN 'VIEW'
            WHEN table_type = 'EXTERNAL' OR table_location LIKE 'dbfs:/mnt%'
                OR table_location LIKE 'abfss://%' THEN 'EXTERNAL'
            ELSE 'MANAGED' END AS expected
    FROM real_successes
    QUALIFY row_number() OVER (
        PARTITION BY target_table
        ORDER BY execution_time DESC, coalesce(table_type, '') DESC, logged_location DESC
    ) = 1
)
SELECT target_name,
    CASE WHEN expected IS NULL THEN 'UNLOGGED'
        WHEN table_type IS NULL THEN 'MISSING'
        WHEN table_type <> expected THEN 'WRONG_TYPE'
        WHEN expected = 'EXTERNAL'
            AND rtrim(coalesce(table_location, ''), '/') <> rtrim(logged_location, '/')
            THEN 'WRONG_LOCATION'
        WHEN table_owner IS DISTINCT FROM 'data_stewards' THEN 'WRONG_OWNER'
        ELSE 'OK' END AS finding
FROM logged FULL JOIN target_objects USING (target_name)

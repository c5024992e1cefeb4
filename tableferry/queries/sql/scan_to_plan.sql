-- uses: listed_objects, current_calls
SELECT db_name, action, count(*) AS objects,
    count(*) / sum(count(*)) OVER (PARTITION BY db_name) AS share
FROM (
    SELECT db_name,
        CASE WHEN described_at IS NULL THEN 'UNKNOWN'
            WHEN table_type = 'VIEW' THEN 'CREATE_VIEW'
            WHEN table_type = 'EXTERNAL' OR table_location LIKE 'dbfs:/mnt%'
                OR table_location LIKE 'abfss://%'
                THEN if(table_provider = 'hive', 'RECREATE', 'REGISTER')
            WHEN table_type = 'MANAGED'
                THEN if(lower(table_provider) = 'delta', 'COPY', 'UNSUPPORTED')
            ELSE 'UNROUTED' END AS action
    FROM listed_objects LEFT JOIN current_calls USING (db_name, table_name)
)
GROUP BY db_name, action

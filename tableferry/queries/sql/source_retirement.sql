-- uses: view_dependencies, real_successes
WITH sources AS (
    SELECT source_table,
        bool_or(target_table IN (SELECT target_name FROM target_objects)) AS has_target,
        bool_or(
            table_type = 'MANAGED'
            AND (table_location LIKE 'dbfs:/mnt%' OR table_location LIKE 'abfss://%')
        ) AS shares_files
    FROM real_successes
    GROUP BY source_table
), readers AS (
    SELECT 'hive_metastore.' || dependency AS source_table, count(*) AS reader_count
    FROM view_dependencies
    WHERE 'hive_metastore.' || view_name NOT IN (SELECT source_table FROM sources)
    GROUP BY ALL
)
SELECT source_table, coalesce(reader_count, 0) AS open_readers,
    CASE WHEN NOT has_target THEN 'TARGET_GONE' WHEN shares_files THEN 'SHARES_FILES'
        WHEN reader_count > 0 THEN 'STILL_READ' ELSE 'SAFE' END AS verdict
FROM sources LEFT JOIN readers USING (source_table)

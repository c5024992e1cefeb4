SELECT DISTINCT
    'hive_metastore' AS source_catalog, db_name AS source_database, table_name AS source_table,
    'main' AS target_catalog, db_name AS target_database, table_name AS target_table,
    table_type, table_provider, table_location
FROM scan_inventory
WHERE error = '' AND db_name <> '' AND table_name <> ''

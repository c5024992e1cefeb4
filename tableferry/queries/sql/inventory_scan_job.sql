-- uses: listed_objects, metadata_pivot
SELECT * FROM scan_inventory
UNION ALL
SELECT coalesce(p.db_name, ''), coalesce(p.table_name, 'hive_metastore.' || l.object_name),
    coalesce(table_type, ''), coalesce(table_location, ''), coalesce(table_provider, ''),
    coalesce(error, 'not described')
FROM listed_objects l
LEFT JOIN (
    SELECT * FROM metadata_pivot
    QUALIFY described_at = max(described_at) OVER (PARTITION BY full_name)
) p ON p.full_name = 'hive_metastore.' || l.object_name

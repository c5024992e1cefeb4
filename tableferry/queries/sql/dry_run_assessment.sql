-- uses: valid_moves, listed_objects
SELECT source_name AS source_table, target_name AS target_table,
    table_location, table_type, table_provider,
    if(status = '', '', 'REGISTER TABLE ' || target_name || ' FROM ' || source_name) AS command,
    status,
    CASE status
        WHEN '' THEN 'A SerDe table is re-created from its definition, which a dry run cannot try'
        WHEN 'SOURCE_MISSING' THEN 'The source catalog does not list this object'
        WHEN 'NO_LOCATION' THEN 'The mapping gives no location to register'
        WHEN 'TARGET_CONFLICT' THEN 'The target exists and is not an external table'
        ELSE 'The table can be registered over its files' END AS description
FROM (
    SELECT *,
        CASE WHEN table_provider = 'hive' THEN ''
            WHEN object_name NOT IN (SELECT object_name FROM listed_objects) THEN 'SOURCE_MISSING'
            WHEN coalesce(table_location, '') = '' THEN 'NO_LOCATION'
            WHEN target_name IN (
                SELECT target_name FROM target_objects WHERE table_type <> 'EXTERNAL'
            ) THEN 'TARGET_CONFLICT'
            ELSE 'DRY_RUN' END AS status
    FROM valid_moves
    WHERE in_place
)

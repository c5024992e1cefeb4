-- The distinct catalog objects that the scan listed.
SELECT DISTINCT db_name, table_name, db_name || '.' || table_name AS object_name
FROM object_listing
WHERE NOT is_temporary

SELECT * FROM table_mapping
WHERE table_type = 'EXTERNAL' OR table_location LIKE 'dbfs:/mnt%' OR table_location LIKE 'abfss://%'

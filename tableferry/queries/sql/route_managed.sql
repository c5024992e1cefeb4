SELECT * FROM table_mapping
WHERE table_type = 'MANAGED'
    AND table_location NOT LIKE 'dbfs:/mnt%' AND table_location NOT LIKE 'abfss://%'

SELECT source_catalog, source_database, source_table FROM table_mapping WHERE table_type = 'VIEW'

SELECT * FROM migration_log WHERE batch_id = (SELECT max(batch_id) FROM migration_log)

SELECT coalesce(nullif(max(batch_id) + 1, 0), 1) AS batch_id FROM migration_log

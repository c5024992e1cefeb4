-- uses: batch_report
SELECT target_table, status, 'data_stewards' AS owner FROM batch_report WHERE NOT dry_run

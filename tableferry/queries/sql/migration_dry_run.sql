-- uses: dry_run_assessment, next_batch_id
SELECT * EXCLUDE (command), true AS dry_run, (SELECT batch_id FROM next_batch_id) AS batch_id
FROM dry_run_assessment

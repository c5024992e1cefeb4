-- The tables to be copied, with their sizes where known.
-- uses: valid_moves, current_calls
SELECT DISTINCT db_name, table_name, size_bytes
FROM valid_moves LEFT JOIN current_calls USING (db_name, table_name)
WHERE action = 'COPY'

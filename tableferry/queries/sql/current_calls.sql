-- Each object's latest complete call, with the size that it states.
-- uses: calls
SELECT *, TRY_CAST(regexp_extract(size_text, '^([0-9]{1,18}) bytes', 1) AS BIGINT) AS size_bytes
FROM calls
WHERE is_complete
QUALIFY described_at = max(described_at) OVER (PARTITION BY db_name, table_name)

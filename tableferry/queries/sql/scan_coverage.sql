-- uses: listed_objects, calls
WITH latest AS (
    SELECT *, count(call_error) OVER one_object AS failures
    FROM calls
    WINDOW one_object AS (PARTITION BY db_name, table_name)
    QUALIFY described_at = max(described_at) OVER one_object
)
SELECT db_name,
    count(*) AS listed,
    count(*) FILTER (is_complete) AS complete,
    count(call_error) AS failed,
    count(*) FILTER (NOT is_complete AND call_error IS NULL) AS cut_short,
    count(*) FILTER (described_at IS NULL) AS undescribed,
    count(*) FILTER (is_complete AND failures > 0) AS recovered
FROM listed_objects LEFT JOIN latest USING (db_name, table_name)
GROUP BY db_name

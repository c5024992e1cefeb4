-- uses: calls
WITH numbered AS (
    SELECT *,
        row_number() OVER (PARTITION BY db_name, table_name ORDER BY described_at)
        - row_number() OVER (
            PARTITION BY db_name, table_name, table_type, table_provider, table_location
            ORDER BY described_at
        ) AS stretch
    FROM calls
    WHERE is_complete
)
SELECT db_name, table_name, min(described_at) AS valid_from,
    lead(min(described_at)) OVER (
        PARTITION BY db_name, table_name ORDER BY min(described_at)
    ) AS valid_to,
    table_type, table_provider, table_location, count(*) AS calls
FROM numbered
GROUP BY db_name, table_name, table_type, table_provider, table_location, stretch

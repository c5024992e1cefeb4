-- uses: sized_copies
SELECT db_name, table_name,
    (row_number() OVER (PARTITION BY db_name ORDER BY size_bytes DESC, table_name))::INT
        AS size_rank,
    size_bytes,
    size_bytes / nullif(sum(size_bytes) OVER (PARTITION BY db_name), 0) AS share
FROM sized_copies
WHERE size_bytes IS NOT NULL
QUALIFY size_rank <= 5

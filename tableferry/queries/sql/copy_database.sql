WITH figures AS (
    SELECT 'lineitem' AS table_name, * FROM (
        UNPIVOT (SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] FROM lineitem)
        ON COLUMNS(*)
    )
    UNION ALL SELECT 'orders', * FROM (
        UNPIVOT (SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] FROM orders)
        ON COLUMNS(*)
    )
    UNION ALL SELECT 'documents', * FROM (
        UNPIVOT (SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] FROM documents)
        ON COLUMNS(*)
    )
    UNION ALL SELECT 'embeddings', * FROM (
        UNPIVOT (SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] FROM embeddings)
        ON COLUMNS(*)
    )
)
SELECT f.table_name, c.column_name, (c.ordinal_position - 1)::INT AS column_position,
    f.value[1] AS row_count, f.value[1] - f.value[2] AS null_count, f.value[3] AS distinct_count
FROM figures f
JOIN information_schema.columns c ON c.table_name = f.table_name AND c.column_name = f.name

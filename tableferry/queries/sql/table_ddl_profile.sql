WITH tokens AS (
    SELECT source_name, unnest(found) AS token, generate_subscripts(found, 1) AS place
    FROM (
        SELECT source_name, regexp_extract_all(
            ddl,
            '(?s)--[^\n]*|/\*.*?\*/|''(?:[^''\\]|\\.)*''|"(?:[^"\\]|\\.)*"|(?:`[^`]*`)+'
            || '|[\pL\pN_]+|\S'
        ) AS found
        FROM table_defs
        WHERE regexp_matches(ddl, '(?i)^\s*CREATE\s+(EXTERNAL\s+)?TABLE\b')
    )
), words AS (
    SELECT *, lower(token) AS word, lag(lower(token)) OVER text AS earlier,
        lead(lower(token)) OVER text AS later,
        sum((token = '(')::INT - (token = ')')::INT) OVER text AS depth
    FROM tokens
    WHERE token NOT LIKE '--%' AND token NOT LIKE '/*%'
    WINDOW text AS (PARTITION BY source_name ORDER BY place)
), clauses AS (
    SELECT *, last(if(depth = 0, earlier || ' ' || word, NULL) IGNORE NULLS)
        OVER (PARTITION BY source_name ORDER BY place) AS clause
    FROM words
), profiles AS (
    SELECT source_name,
        coalesce(
            arg_min(word, place) FILTER (depth = 0 AND earlier = 'using'),
            max('hive') FILTER (clause IN ('row format', 'stored as')),
            ''
        ) AS table_format,
        coalesce(
            string_agg(trim(word, '`'), ',' ORDER BY place)
                FILTER (clause = 'partitioned by' AND depth = 1 AND earlier IN ('(', ',')),
            ''
        ) AS partition_columns,
        coalesce(
            max(TRY_CAST(word AS INT))
                FILTER (depth = 0 AND earlier = 'into' AND later = 'buckets'),
            0
        ) AS buckets,
        coalesce(
            arg_min(token[2:-2], place)
                FILTER (depth = 0 AND earlier = 'location' AND token[1] IN ('''', '"')),
            ''
        ) AS table_location
    FROM clauses
    GROUP BY source_name
)
SELECT * EXCLUDE (ddl) FROM table_defs LEFT JOIN profiles USING (source_name)

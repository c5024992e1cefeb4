-- Every place at which a view's query names a source object as a table.
-- uses: view_words
WITH bracketed AS (
    SELECT *, max(if(word = '(', place, 0)) OVER same_depth AS bracket,
        last(if(word = '(', coalesce(earlier, ''), NULL) IGNORE NULLS) OVER same_depth AS called
    FROM view_words
    WHERE place > cut
    WINDOW same_depth AS (PARTITION BY view_name, depth ORDER BY place)
), claused AS (
    SELECT *, last(
        CASE WHEN word = 'from' AND (
                earlier = 'distinct' OR called IN ('extract', 'trim', 'substring', 'overlay')
            ) THEN NULL
            WHEN word IN ('select', 'from', 'where', 'group', 'order', 'having') THEN word END
        IGNORE NULLS
    ) OVER (PARTITION BY view_name, bracket ORDER BY place) AS clause,
    lag(earlier) OVER (PARTITION BY view_name ORDER BY place) AS second_last,
    string_split(replace(word, '`', ''), '.') AS parts
    FROM bracketed
)
SELECT view_name, place, parts[-2] || '.' || parts[-1] AS dependency
FROM claused
WHERE clause = 'from' AND earlier IN ('from', 'join', ',') AND second_last <> 'distinct'
    AND later <> '(' AND (len(parts) = 2 OR len(parts) = 3 AND parts[1] = 'hive_metastore')

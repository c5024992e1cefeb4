-- The tokens of readable views without gaps and comments, with their depth and the query's start.
-- uses: view_tokens
WITH words AS (
    SELECT *, lower(token) AS word, lag(lower(token)) OVER text AS earlier,
        lead(token, 1, '') OVER text AS later,
        sum((token = '(')::INT - (token = ')')::INT) OVER text AS depth
    FROM view_tokens
    WHERE NOT regexp_matches(token, '(?s)^(\s|--|/\*.)')
    WINDOW text AS (PARTITION BY view_name ORDER BY place)
), cuts AS (
    SELECT view_name, min(place) FILTER (word = 'as' AND depth = 0) AS cut
    FROM words
    GROUP BY view_name
    HAVING min(depth) >= 0 AND arg_max(depth, place) = 0
        AND NOT bool_or(token IN ('''', '"', '`', '/*'))
)
SELECT * FROM words JOIN cuts USING (view_name)

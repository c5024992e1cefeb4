-- uses: view_tokens, view_words
WITH parts AS (
    SELECT view_name,
        trim(string_agg(if(place < cut, token, ''), '' ORDER BY place), E' \t\r\n') AS header_tail,
        trim(string_agg(if(place > cut, token, ''), '' ORDER BY place), E' \t\r\n') AS body
    FROM view_tokens JOIN (SELECT DISTINCT view_name, cut FROM view_words) USING (view_name)
    GROUP BY view_name
    HAVING body <> ''
)
SELECT view_name, header_tail, body FROM view_defs LEFT JOIN parts USING (view_name)

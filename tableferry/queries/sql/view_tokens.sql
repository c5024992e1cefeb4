-- The text after each view's name, cut into comments, strings, names, gaps and single characters.
SELECT view_name, unnest(found) AS token, generate_subscripts(found, 1) AS place
FROM (
    SELECT view_name, regexp_extract_all(
        regexp_extract(
            ddl,
            '(?is)^\s*CREATE\s+(?:OR\s+REPLACE\s+)?VIEW\b\s*(?:[\pL\pN_.]|`[^`]*`)+(.*)',
            1
        ),
        '(?s)--[^\n]*|/\*.*?\*/|''(?:[^''\\]|\\.)*''|"(?:[^"\\]|\\.)*"'
        || '|(?:[\pL\pN_.]|`[^`]*`)+|\s+|/\*|.'
    ) AS found
    FROM view_defs
)

-- uses: migration_plan
SELECT source_name, target_name,
    nullif(found.head, '') || target_name || found.tail AS command
FROM (
    SELECT DISTINCT source_name, target_name,
        regexp_extract(
            ddl,
            '(?is)^(\s*CREATE\s+(?:EXTERNAL\s+)?TABLE\b\s*(?:IF\s+NOT\s+EXISTS\b\s*)?)'
            || '(?:[\pL\pN_]+|(?:`[^`]*`)+)(?:\.(?:[\pL\pN_]+|(?:`[^`]*`)+)){0,2}(.*)',
            ['head', 'tail']
        ) AS found
    FROM migration_plan LEFT JOIN table_defs USING (source_name)
    WHERE action = 'RECREATE' AND source_name IS NOT NULL AND target_name IS NOT NULL
)

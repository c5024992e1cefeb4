-- uses: view_tokens, view_body, table_mentions, view_targets, object_targets
WITH named AS (
    SELECT t.*, m.dependency AS as_table,
        regexp_extract(
            token,
            '(?i)^(?:`?hive_metastore`?\.)?([^.''" ]+\.[^. ]+)(\..*)',
            ['qualifier', 'rest']
        ) AS found
    FROM view_tokens t LEFT JOIN table_mentions m USING (view_name, place)
), rewritten AS (
    SELECT n.view_name, string_agg(
        if(
            d.dependency IS NULL,
            token,
            coalesce(new_name, target_catalog || '.' || d.dependency)
                || if(as_table IS NULL, found.rest, '')
        ),
        '' ORDER BY place
    ) AS wording
    FROM named n
    JOIN view_targets USING (view_name)
    LEFT JOIN (SELECT DISTINCT view_name, dependency FROM table_mentions) d
        ON d.view_name = n.view_name
        AND d.dependency = coalesce(as_table, lower(replace(found.qualifier, '`', '')))
    LEFT JOIN object_targets o ON o.object_name = d.dependency
    WHERE n.view_name IN (SELECT view_name FROM view_body WHERE body IS NOT NULL)
    GROUP BY n.view_name
)
SELECT view_name, target_name, 'CREATE OR REPLACE VIEW ' || target_name || wording AS command
FROM view_targets LEFT JOIN rewritten USING (view_name)

-- uses: valid_moves, listed_objects, view_rewrite, view_order, table_ddl_retarget
WITH steps AS (
    SELECT DISTINCT m.source_name, m.target_name, action, phase, object_name,
        if(action = 'CREATE_VIEW', o.level, 0) AS level,
        CASE action WHEN 'CREATE_VIEW' THEN v.command WHEN 'RECREATE' THEN t.command
            ELSE action || ' TABLE ' || m.target_name || ' FROM ' || m.source_name END AS wording
    FROM valid_moves m
    LEFT JOIN view_rewrite v ON v.view_name = m.object_name
    LEFT JOIN view_order o ON o.view_name = m.object_name
    LEFT JOIN table_ddl_retarget t
        ON t.source_name = m.source_name AND t.target_name = m.target_name
    WHERE action <> 'UNROUTED' AND (action <> 'CREATE_VIEW' OR m.target_name = v.target_name)
)
SELECT source_name, target_name, action, phase, level,
    CASE WHEN action = 'UNSUPPORTED' THEN 'UNSUPPORTED'
        WHEN l.object_name IS NULL THEN 'SOURCE_MISSING'
        WHEN wording IS NULL THEN 'NO_DEFINITION'
        WHEN level IS NULL THEN 'CYCLE'
        ELSE 'READY' END AS state,
    if(state = 'READY', wording, NULL) AS command
FROM steps LEFT JOIN listed_objects l USING (object_name)

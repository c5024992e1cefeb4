-- uses: view_dependencies, view_targets, object_targets, listed_objects
SELECT view_name, dependency,
    CASE WHEN l.object_name IS NULL THEN 'MISSING'
        WHEN new_name IS NULL THEN 'UNMAPPED'
        WHEN NOT is_moved THEN 'NOT_MOVED'
        WHEN split_part(new_name, '.', 1) <> target_catalog THEN 'OTHER_CATALOG'
        WHEN new_name <> target_catalog || '.' || dependency THEN 'RENAMED' END AS finding
FROM view_dependencies
JOIN view_targets USING (view_name)
LEFT JOIN listed_objects l ON l.object_name = dependency
LEFT JOIN object_targets o ON o.object_name = dependency
WHERE finding IS NOT NULL

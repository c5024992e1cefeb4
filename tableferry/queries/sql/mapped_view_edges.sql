-- uses: mapped_views, view_dependencies
SELECT * FROM view_dependencies
WHERE view_name IN (FROM mapped_views) AND dependency IN (FROM mapped_views)

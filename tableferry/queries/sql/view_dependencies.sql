-- uses: table_mentions
SELECT DISTINCT view_name, dependency FROM table_mentions WHERE dependency <> view_name

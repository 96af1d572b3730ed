SELECT * FROM mart_checks
UNION ALL SELECT 'overall', count(*) FILTER (NOT passed), 0, bool_and(passed) FROM mart_checks

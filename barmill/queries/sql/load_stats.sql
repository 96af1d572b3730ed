SELECT file_name, CASE WHEN lines IS NULL THEN 'rejected' ELSE 'loaded' END AS status,
       coalesce(added, 0) AS inserted, coalesce(lines, 0) - coalesce(added, 0) AS skipped
FROM file_cells
LEFT JOIN (SELECT file_name, count(*) AS lines FROM offered GROUP BY ALL) USING (file_name)
LEFT JOIN (SELECT file_name, count(*) AS added FROM appended GROUP BY ALL) USING (file_name)

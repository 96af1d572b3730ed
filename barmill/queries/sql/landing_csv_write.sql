SELECT file_name, count(*) AS bars FROM extracted JOIN file_names USING (ticker) GROUP BY file_name

WITH first_faults AS (
    SELECT file_name, arg_min('row ' || row_no || ': ' || array_to_string(faults, ', '), row_no) AS fault
    FROM typed_rows WHERE len(faults) > 0 GROUP BY ALL
)
SELECT file_name,
       CASE WHEN len(header) = 0 THEN 'empty file'
            WHEN len(missing_names) > 0 THEN 'missing columns: ' || array_to_string(missing_names, ', ')
            WHEN len(data_rows) = 0 THEN 'no data rows'
            ELSE fault END AS reason
FROM file_cells LEFT JOIN first_faults USING (file_name)
WHERE reason IS NOT NULL

SELECT file_name, len(missing_names) = 0 AS header_ok, header = required AS standard_order, missing_names,
       list_filter(header, lambda name: NOT list_contains(required, name)) AS extra_names
FROM file_cells

SELECT file_name, row_no, faults FROM typed_rows WHERE len(missing_names) = 0 AND len(faults) > 0

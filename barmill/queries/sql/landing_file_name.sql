SELECT ticker, file_name FROM file_names

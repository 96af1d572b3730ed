SELECT * FROM mart_checks WHERE check_name = 'row_parity'

SELECT * FROM mart_checks WHERE check_name = 'null_dates'

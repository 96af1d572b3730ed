SELECT * FROM mart_checks WHERE check_name = 'month_coverage'

SELECT * FROM mart_checks WHERE check_name = 'duplicate_keys'

SELECT * EXCLUDE (table_name) FROM load_checks WHERE table_name = 'stock_prices_raw' AND check_name = 'duplicate_keys'

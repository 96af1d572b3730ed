SELECT * FROM load_checks

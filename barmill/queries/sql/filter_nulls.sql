SELECT * FROM vendor_quotes WHERE bar_time IS NULL OR ticker IS NULL OR close_px IS NULL

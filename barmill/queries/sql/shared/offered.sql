-- The lines of the files in which no row has a fault.
SELECT file_name, arrived_at, row_no,
       trade_date, symbol, company_name, open_price, high_price, low_price, close_price, volume
FROM typed_rows
QUALIFY max(len(faults)) OVER (PARTITION BY file_name) = 0

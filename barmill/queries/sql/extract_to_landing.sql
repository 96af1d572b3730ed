SELECT replace(ticker, '.', '_') || '_raw_2025-03-31.csv' AS file_name, date AS trade_date, ticker, company,
       open AS open_px, high AS high_px, low AS low_px, close AS close_px, volume
FROM extracted

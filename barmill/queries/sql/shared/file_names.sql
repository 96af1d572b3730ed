-- The name that each watched ticker's landing file is written under.
SELECT ticker,
       replace(CASE WHEN contains(ticker, '_') OR strlen(ticker) > 64 THEN ticker[:16] || '~' || md5(ticker)
                    ELSE ticker END, '.', '_') || '_raw_2025-03-31.csv' AS file_name
FROM watchlist

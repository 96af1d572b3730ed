SELECT ticker, trade_date, quote_id, open_px, high_px, low_px, close_px, volume, fetched_at
FROM dated_quotes
WHERE complete
QUALIFY row_number() OVER (PARTITION BY ticker, trade_date ORDER BY quote_id) = 1

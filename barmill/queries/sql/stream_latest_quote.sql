SELECT ticker, trade_date, close_px, volume, fetched_at, quote_id
FROM dated_quotes
WHERE priced AND trade_date <= fetched_at::DATE
QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY trade_date DESC, fetched_at DESC, quote_id DESC) = 1

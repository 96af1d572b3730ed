SELECT trade_date AS date, ticker, company, open_px AS open, high_px AS high, low_px AS low, close_px AS close, volume
FROM dated_quotes JOIN watchlist USING (ticker)
WHERE trade_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY ticker, trade_date ORDER BY fetched_at DESC, quote_id DESC) = 1

SELECT bar_time AS date, ticker, open_px AS open, high_px AS high, low_px AS low, close_px AS close,
       volume, fetched_at, quote_id
FROM vendor_quotes

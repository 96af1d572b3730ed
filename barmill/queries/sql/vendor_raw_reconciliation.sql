WITH newest AS (
    SELECT ticker AS symbol, trade_date, close_px
    FROM dated_quotes
    WHERE priced
    QUALIFY row_number() OVER (PARTITION BY ticker, trade_date ORDER BY fetched_at DESC, quote_id DESC) = 1
)
SELECT symbol,
       count(*) FILTER (distance < 0.00555) AS matching_days,
       count(*) FILTER (distance >= 0.00555) AS differing_days,
       count(*) FILTER (close_price IS NULL) AS vendor_only_days,
       count(*) FILTER (close_px IS NULL) AS stored_only_days,
       min(trade_date) FILTER (distance >= 0.00555) AS first_difference
FROM (
    SELECT *, abs(close_px - close_price::DOUBLE) AS distance
    FROM newest FULL JOIN stock_prices_raw USING (symbol, trade_date)
)
GROUP BY symbol

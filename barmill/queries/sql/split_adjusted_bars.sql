WITH usable AS (
    SELECT * FROM stock_splits
    WHERE new_shares > 0 AND old_shares > 0 AND ex_date <= DATE '2025-03-31'
    QUALIFY row_number() OVER (PARTITION BY symbol, ex_date ORDER BY new_shares DESC, old_shares DESC) = 1
)
SELECT b.symbol, trade_date, coalesce(product(old_shares::DOUBLE / new_shares), 1) AS factor,
       open_price * factor AS adj_open, high_price * factor AS adj_high, low_price * factor AS adj_low,
       close_price * factor AS adj_close, volume / factor AS adj_volume
FROM stock_prices_raw b
LEFT JOIN usable s ON s.symbol = b.symbol AND ex_date > trade_date AND ex_date > ingested_at::DATE
GROUP BY b.symbol, trade_date, open_price, high_price, low_price, close_price, volume

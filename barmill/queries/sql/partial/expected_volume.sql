-- All columns but the forecast itself.
SELECT symbol, trade_date, lag(ln(volume)) OVER history AS baseline, ln(volume) AS actual
FROM stock_prices_raw
WHERE volume > 0
WINDOW history AS (PARTITION BY symbol ORDER BY trade_date)
QUALIFY row_number() OVER history > 30 AND trade_date >= DATE '2024-10-01'

WITH paired AS (
    SELECT symbol, b.trade_date, close_px, fetched_at, close_price / close_px AS ratio,
           ln(close_price / (close_price - if(close_price = round(close_price, 2), 0.005, 0.00005))) AS blur
    FROM dated_quotes q JOIN stock_prices_raw b ON symbol = ticker AND b.trade_date = q.trade_date
    WHERE priced AND close_px > 0 AND close_price > 0
    QUALIFY row_number() OVER (PARTITION BY symbol, b.trade_date ORDER BY fetched_at DESC, quote_id DESC) = 1
),
steps AS (
    SELECT symbol, trade_date AS last_old_date, lead(trade_date) OVER history AS next_date, fetched_at,
           ratio / lead(ratio, 1, 1) OVER history AS new_per_old_share,
           abs(ln(lead(close_px, 1, close_px) OVER history / close_px)) AS quoted_move,
           abs(ln(ratio / lag(ratio) OVER history))
               + abs(ln(lead(ratio, 2, 1) OVER history / lead(ratio, 1, 1) OVER history)) AS unevenness,
           sum(blur) OVER (history ROWS BETWEEN CURRENT ROW AND 1 FOLLOWING) AS step_blur,
           sum(blur) OVER (history ROWS BETWEEN 1 PRECEDING AND 2 FOLLOWING) AS all_blur
    FROM paired
    WINDOW history AS (PARTITION BY symbol ORDER BY trade_date)
)
SELECT symbol, last_old_date, next_date AS trade_date, new_per_old_share,
       EXISTS (SELECT 1 FROM stock_splits s
               WHERE s.symbol = steps.symbol AND new_shares > 0 AND old_shares > 0
                 AND ex_date BETWEEN last_old_date - 7 AND coalesce(next_date, fetched_at::DATE) + 7) AS is_listed
FROM steps
WHERE abs(ln(new_per_old_share)) >= ln(1.2) + step_blur AND quoted_move < abs(ln(new_per_old_share)) / 2
  AND unevenness < 0.05 + all_blur

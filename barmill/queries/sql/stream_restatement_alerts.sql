WITH compared AS (
    SELECT DISTINCT quote_id, ticker, fetched_at, q.trade_date,
           abs(close_px - close_price::DOUBLE) > greatest(0.00555, 0.01 * abs(close_price::DOUBLE)) AS differs
    FROM dated_quotes q JOIN stock_prices_raw b ON symbol = ticker AND b.trade_date = q.trade_date
    WHERE priced
)
SELECT ticker, fetched_at, count(*) AS compared, count(*) FILTER (differs) AS restated,
       min(trade_date) FILTER (differs) AS first_date, max(trade_date) FILTER (differs) AS last_date
FROM compared
GROUP BY ticker, fetched_at
HAVING bool_or(differs)

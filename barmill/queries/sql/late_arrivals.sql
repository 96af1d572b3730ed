WITH loaded AS (SELECT symbol, trade_date, ingested_at::DATE AS load_date FROM stock_prices_raw),
loads AS (SELECT symbol, load_date, max(trade_date) AS newest FROM loaded GROUP BY ALL),
judged AS (
    SELECT *,
           load_date = min(load_date) OVER (PARTITION BY symbol) AS backfill,
           EXISTS (SELECT 1 FROM loads l
                   WHERE l.symbol = b.symbol AND l.load_date < b.load_date AND l.newest > b.trade_date) AS late
    FROM loaded b
)
SELECT load_date, count(*) AS bars, count(DISTINCT symbol) AS symbols, count(*) FILTER (backfill) AS backfill_bars,
       count(*) FILTER (late) AS late_bars, (max(load_date - trade_date) FILTER (late))::INT AS max_delay_days
FROM judged
GROUP BY load_date

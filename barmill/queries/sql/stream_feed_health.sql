SELECT time_bucket(INTERVAL 15 MINUTES, fetched_at) - to_minutes(back) AS window_start,
       count(*) AS deliveries, count(DISTINCT quote_id) AS quotes, count(DISTINCT ticker) AS tickers,
       count(DISTINCT quote_id) FILTER (NOT complete) AS incomplete_quotes
FROM (SELECT *, unnest([0, 15, 30, 45]) AS back FROM dated_quotes)
GROUP BY window_start

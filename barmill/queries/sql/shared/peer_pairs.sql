-- Every two peers with at least 60 shared days.
WITH peers AS (
    SELECT DISTINCT a.symbol AS symbol_a, b.symbol AS symbol_b
    FROM symbol_sectors a JOIN symbol_sectors b ON a.peer_group = b.peer_group AND a.symbol < b.symbol
)
SELECT symbol_a, symbol_b, count(*)::INT AS shared_days,
       CASE WHEN min(a.r) < max(a.r) AND min(b.r) < max(b.r) THEN corr(a.r, b.r) END AS correlation
FROM peers
JOIN log_returns a ON a.symbol = symbol_a
JOIN log_returns b ON b.symbol = symbol_b AND b.trade_date = a.trade_date
GROUP BY symbol_a, symbol_b
HAVING count(*) >= 60

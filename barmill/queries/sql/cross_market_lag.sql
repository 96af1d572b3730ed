SELECT symbol, count(*)::INT AS paired_days,
       CASE WHEN min(r) < max(r) AND min(move) < max(move) THEN corr(r, move) END AS correlation
FROM log_returns own
ASOF JOIN (SELECT trade_date, avg(r) AS move FROM log_returns WHERE market = 'US' GROUP BY ALL) us
       ON own.trade_date > us.trade_date
WHERE market = 'IN' AND own.trade_date - us.trade_date <= 7
GROUP BY symbol
HAVING count(*) >= 60

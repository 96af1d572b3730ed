SELECT grain, symbol, date_trunc(grain, trade_date)::DATE AS period_start,
       arg_min(open_price, trade_date) AS open_price, max(high_price) AS high_price, min(low_price) AS low_price,
       arg_max(close_price, trade_date) AS close_price, TRY_CAST(sum(volume) AS BIGINT) AS volume, count(*)::INT AS bars
FROM (SELECT *, unnest(['week', 'month', 'quarter', 'year']) AS grain FROM stock_prices_raw)
GROUP BY grain, symbol, period_start

SELECT symbol, trade_date,
       round(open_price::DECIMAL(18,4), 2)::DECIMAL(15,2) AS open_price,
       round(high_price::DECIMAL(18,4), 2)::DECIMAL(15,2) AS high_price,
       round(low_price::DECIMAL(18,4), 2)::DECIMAL(15,2) AS low_price,
       round(close_price::DECIMAL(18,4), 2)::DECIMAL(15,2) AS close_price
FROM stock_prices_raw

SELECT row_number() OVER (ORDER BY symbol, trade_date) AS line_no, symbol,
       strftime(trade_date, '%Y-%m-%d') AS date_label, strftime(trade_date, '%Y-%m') AS month_label,
       round(close_price::DECIMAL(18,4), 2)::VARCHAR AS close_label, format('{:,}', volume) AS volume_label
FROM stock_prices_raw

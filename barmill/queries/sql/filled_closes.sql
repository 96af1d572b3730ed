SELECT e.symbol, session_date, close_price, trade_date AS source_date, trade_date <> session_date AS is_filled
FROM expected_days e ASOF JOIN stock_prices_raw b ON b.symbol = e.symbol AND e.session_date >= b.trade_date

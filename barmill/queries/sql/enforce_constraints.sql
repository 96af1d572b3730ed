SELECT DISTINCT quote_id, ticker, trade_date,
       list_filter([if(ticker IS NULL, 'null_ticker', NULL),
                    if(bar_time IS NULL, 'null_date', NULL),
                    if(len(list_filter(prices, lambda p: NOT isnan(p))) < 4, 'null_price', NULL),
                    if(volume IS NULL, 'null_volume', NULL),
                    if(len(list_filter(prices, lambda p: NOT isnan(p) AND abs(p) >= 1e11)) > 0, 'price_overflow', NULL),
                    if(length(ticker) > 20, 'long_ticker', NULL),
                    if(length(company) > 150, 'long_company', NULL)], lambda rule: rule IS NOT NULL) AS broken_rules
FROM (SELECT *, [open_px, high_px, low_px, close_px] AS prices FROM dated_quotes)
LEFT JOIN watchlist USING (ticker)
WHERE len(broken_rules) > 0

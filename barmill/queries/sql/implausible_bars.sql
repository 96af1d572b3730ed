SELECT symbol, trade_date, id,
       open_price <= 0 OR high_price <= 0 OR low_price <= 0 OR close_price <= 0 AS nonpositive_price,
       high_price < low_price AS inverted_range,
       open_price > high_price OR close_price > high_price
           OR open_price < low_price OR close_price < low_price AS outside_range,
       volume < 0 AS negative_volume,
       volume = 0 AND high_price <> low_price AS moved_without_volume,
       session_date IS NULL AS off_calendar
FROM bar_units b LEFT JOIN sessions s ON s.market = b.market AND session_date = trade_date
WHERE nonpositive_price OR inverted_range OR outside_range OR negative_volume OR moved_without_volume OR off_calendar

-- Each market's distinct sessions, numbered.
SELECT *, row_number() OVER (PARTITION BY market ORDER BY session_date) AS session_no
FROM (SELECT DISTINCT market, session_date FROM trading_calendar)

WITH placed AS (
    SELECT b.*, coalesce(s.sector, 'Unclassified') AS sector, year(trade_date)::INT AS trade_year
    FROM bar_units b LEFT JOIN (SELECT symbol, min(sector) AS sector FROM members GROUP BY symbol) s USING (symbol)
)
SELECT market, sector, trade_year, count(*) AS bars, count(DISTINCT symbol) AS symbols,
       count(DISTINCT company_name) AS companies, count(*) FILTER (close_price > open_price) AS up_bars,
       TRY_CAST(sum(volume) AS BIGINT) AS total_volume
FROM placed
GROUP BY CUBE (market, sector, trade_year)
HAVING count(*) > 0

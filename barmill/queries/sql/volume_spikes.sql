WITH framed AS (
    SELECT *, list_sort(list(volume::HUGEINT) OVER (
                  PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING)) AS earlier
    FROM stock_prices_raw
)
SELECT symbol, trade_date, volume, (earlier[15] + earlier[16]) / 2 AS median_volume, volume / median_volume AS volume_ratio
FROM framed
WHERE len(earlier) = 30 AND earlier[15] + earlier[16] > 0 AND 2 * volume::HUGEINT > 3 * (earlier[15] + earlier[16])

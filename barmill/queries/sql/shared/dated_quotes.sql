-- The feed with each quote's day, and whether it has a usable close or is complete.
SELECT *,
       CAST(bar_time AS DATE) AS trade_date,
       coalesce(ticker IS NOT NULL AND bar_time IS NOT NULL AND isfinite(close_px), false) AS priced,
       coalesce(priced AND volume IS NOT NULL
                AND isfinite(open_px) AND isfinite(high_px) AND isfinite(low_px), false) AS complete
FROM vendor_quotes

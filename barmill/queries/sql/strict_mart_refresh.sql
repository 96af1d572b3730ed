SELECT symbol, trade_date AS blocked_on, 'daily_zero_base' AS reason FROM daily WHERE prev_close = 0
UNION ALL SELECT symbol, trade_date, 'daily_overflow' FROM daily WHERE abs(wide_return_pct) >= 1000000
UNION ALL SELECT symbol, trade_date, 'volatility_overflow' FROM daily WHERE volatility_7d IS NULL
UNION ALL SELECT symbol, month_start, 'monthly_zero_base' FROM symbol_months WHERE opening = 0
UNION ALL SELECT symbol, month_start, 'monthly_overflow' FROM symbol_months WHERE opening <> 0 AND monthly_return_pct IS NULL
UNION ALL SELECT DISTINCT symbol, month_start, 'volume_overflow' FROM monthly WHERE total_volume IS NULL
UNION ALL SELECT symbol, month_start, 'monthly_duplicate' FROM symbol_months WHERE names > 1

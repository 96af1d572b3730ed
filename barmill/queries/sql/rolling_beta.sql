SELECT own.symbol, trade_date,
       CASE WHEN min(tracker.r) OVER frame = max(tracker.r) OVER frame THEN NULL
            WHEN min(own.r) OVER frame = max(own.r) OVER frame THEN 0
            ELSE covar_pop(own.r, tracker.r) OVER frame / var_pop(tracker.r) OVER frame END AS beta,
       CASE WHEN min(tracker.r) OVER frame < max(tracker.r) OVER frame AND min(own.r) OVER frame < max(own.r) OVER frame
            THEN corr(own.r, tracker.r) OVER frame END AS correlation
FROM log_returns own JOIN log_returns tracker USING (trade_date)
WHERE tracker.symbol = 'ZQINDEX' AND own.symbol <> 'ZQINDEX'
WINDOW frame AS (PARTITION BY own.symbol ORDER BY trade_date ROWS 59 PRECEDING)
QUALIFY count(*) OVER frame = 60

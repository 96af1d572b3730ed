WITH newest AS (
    SELECT ticker AS symbol, CAST(bar_time AS DATE) AS trade_date, company, fetched_at, volume,
           open::DECIMAL(13,2) AS open, high::DECIMAL(13,2) AS high, low::DECIMAL(13,2) AS low,
           close::DECIMAL(13,2) AS close
    FROM quotes_in_cents JOIN watchlist USING (ticker)
    WHERE bar_time IS NOT NULL AND volume IS NOT NULL
      AND abs(open_px) < 1e10 AND abs(high_px) < 1e10 AND abs(low_px) < 1e10 AND abs(close_px) < 1e10
    QUALIFY row_number() OVER (PARTITION BY ticker, trade_date ORDER BY fetched_at DESC, quote_id DESC) = 1
)
SELECT CASE WHEN id IS NULL THEN 'insert'
            WHEN fetched_at > ingested_at AND (open <> open_price OR high <> high_price OR low <> low_price
                                               OR close <> close_price OR q.volume <> s.volume) THEN 'update'
            ELSE 'keep' END AS change_type,
       trade_date, symbol, coalesce(company_name, company) AS company_name,
       if(change_type = 'keep', open_price, open) AS open_price, if(change_type = 'keep', high_price, high) AS high_price,
       if(change_type = 'keep', low_price, low) AS low_price, if(change_type = 'keep', close_price, close) AS close_price,
       if(change_type = 'keep', s.volume, q.volume) AS volume
FROM stock_prices_raw s FULL JOIN newest q USING (symbol, trade_date)

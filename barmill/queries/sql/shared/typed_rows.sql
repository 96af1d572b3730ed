-- Every data row under the raw table's names and types, with its faults.
WITH converted AS (
    SELECT file_name, arrived_at, row_no, missing_names, len(cells) > len(header) AS surplus,
           CASE WHEN regexp_matches(date, '^\d{4}-\d\d-\d\d') AND date NOT LIKE '0000%'
                THEN TRY_CAST(date[:10] AS DATE) END AS trade_date,
           CASE WHEN length(ticker) BETWEEN 1 AND 20 THEN ticker END AS symbol,
           CASE WHEN length(company) BETWEEN 1 AND 150 THEN company END AS company_name,
           CASE WHEN regexp_full_match(open, number) THEN TRY_CAST(open AS DECIMAL(38,4)) END AS wide_open,
           CASE WHEN regexp_full_match(high, number) THEN TRY_CAST(high AS DECIMAL(38,4)) END AS wide_high,
           CASE WHEN regexp_full_match(low, number) THEN TRY_CAST(low AS DECIMAL(38,4)) END AS wide_low,
           CASE WHEN regexp_full_match(close, number) THEN TRY_CAST(close AS DECIMAL(38,4)) END AS wide_close,
           CASE WHEN regexp_full_match(volume, number) THEN TRY_CAST(volume AS DECIMAL(38,12)) END AS wide_volume
    FROM (SELECT *, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*' AS number FROM text_rows)
),
fitted AS (
    SELECT *,
           TRY_CAST(wide_open AS DECIMAL(15,4)) AS open_price,
           TRY_CAST(wide_high AS DECIMAL(15,4)) AS high_price,
           TRY_CAST(wide_low AS DECIMAL(15,4)) AS low_price,
           TRY_CAST(wide_close AS DECIMAL(15,4)) AS close_price,
           TRY_CAST(trunc(wide_volume) AS BIGINT) AS volume
    FROM converted
)
SELECT *,
       list_filter([if(trade_date IS NULL, 'date', NULL), if(symbol IS NULL, 'ticker', NULL),
                    if(company_name IS NULL, 'company', NULL), if(open_price IS NULL, 'open', NULL),
                    if(high_price IS NULL, 'high', NULL), if(low_price IS NULL, 'low', NULL),
                    if(close_price IS NULL, 'close', NULL), if(volume IS NULL, 'volume', NULL),
                    if(surplus, 'surplus', NULL)], lambda fault: fault IS NOT NULL) AS faults
FROM fitted

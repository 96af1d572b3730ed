-- Each landing file as a header and rows of unquoted cells.
WITH cut AS (
    SELECT file_name, arrived_at,
           list_transform(
               regexp_extract_all(ltrim(csv_text, chr(65279)), '(?:"[^"]*"?|[^"\r\n])+'),
               lambda record: list_transform(
                   regexp_extract_all(',' || record, ',((?:"[^"]*"?|[^",])*)', 1),
                   lambda cell: CASE WHEN cell LIKE '"%'
                                     THEN replace(regexp_replace(cell, '^"|"$', '', 'g'), '""', '"')
                                     ELSE cell END)) AS records
    FROM landing_files
    WHERE file_name GLOB '*_raw_*.csv'
)
SELECT file_name, arrived_at, coalesce(records[1], []) AS header, records[2:] AS data_rows,
       ['date', 'ticker', 'company', 'open', 'high', 'low', 'close', 'volume'] AS required,
       list_filter(required, lambda name: NOT list_contains(coalesce(records[1], []), name)) AS missing_names
FROM cut

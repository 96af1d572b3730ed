-- Every data row with its cells bound by header name.
SELECT *,
       cells[list_position(header, 'date')] AS date,
       cells[list_position(header, 'ticker')] AS ticker,
       cells[list_position(header, 'company')] AS company,
       cells[list_position(header, 'open')] AS open,
       cells[list_position(header, 'high')] AS high,
       cells[list_position(header, 'low')] AS low,
       cells[list_position(header, 'close')] AS close,
       cells[list_position(header, 'volume')] AS volume
FROM (
    SELECT file_name, arrived_at, header, missing_names,
           unnest(data_rows) AS cells, generate_subscripts(data_rows, 1) AS row_no
    FROM file_cells
)

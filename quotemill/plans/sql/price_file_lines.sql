-- Every data line of a price file, typed, and whether it may be loaded.
WITH picked AS (
    SELECT line.file_id, line.line_no, len(line.cells) <= len(header.cells) AS fits,
           [nullif(line.cells[list_position(header.cells, title)], '')
            FOR title IN ['Ticker', 'Open', 'High', 'Low', 'Close', 'Adj Close', 'Volume']] AS cells
    FROM csv_records AS line
    JOIN csv_records AS header USING (source, file_id)
    WHERE source = 'price' AND header.line_no = 0 AND line.line_no > 0
)
SELECT file_id, line_no::INTEGER AS line_no, cells[1] AS ticker,
       try_cast(cells[2] AS DECIMAL(18, 6)) AS open,
       try_cast(cells[3] AS DECIMAL(18, 6)) AS high,
       try_cast(cells[4] AS DECIMAL(18, 6)) AS low,
       try_cast(cells[5] AS DECIMAL(18, 6)) AS close,
       try_cast(cells[6] AS DECIMAL(18, 6)) AS adj_close,
       try_cast(trunc(try_cast(cells[7] AS DECIMAL(38, 18))) AS BIGINT) AS volume,
       fits AND list_bool_and([
           coalesce(cells[i + 1], 'NaN') = 'NaN'
           OR (regexp_full_match(cells[i + 1], '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
               AND [open, high, low, close, adj_close, volume][i] IS NOT NULL)
           FOR i IN range(1, 7)
       ]) AS is_sound
FROM picked

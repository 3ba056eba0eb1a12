SELECT line_no, CASE WHEN regexp_full_match(cells[1], '\d{4}-\d\d-\d\d') THEN try_cast(cells[1] AS DATE) END AS date,
       nullif(cells[2], '') AS ticker,
       try_cast(cells[3] AS DECIMAL(18, 6)) AS open,
       try_cast(cells[4] AS DECIMAL(18, 6)) AS high,
       try_cast(cells[5] AS DECIMAL(18, 6)) AS low,
       try_cast(cells[6] AS DECIMAL(18, 6)) AS close,
       try_cast(cells[7] AS DECIMAL(18, 6)) AS adj_close,
       try_cast(trunc(try_cast(cells[8] AS DECIMAL(38, 18))) AS BIGINT) AS volume
FROM (SELECT line_no, string_split(line, ',') AS cells FROM price_archive)
WHERE len(cells) = 8 AND date IS NOT NULL AND list_bool_and([
    cells[i + 2] IN ('', 'NaN')
    OR (regexp_full_match(cells[i + 2], '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
        AND [open, high, low, close, adj_close, volume][i] IS NOT NULL)
    FOR i IN range(1, 7)
])

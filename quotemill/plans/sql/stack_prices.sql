SELECT download_id, date, ticker,
       any_value(cell) FILTER (field = 'Open' AND NOT isnan(cell)) AS open,
       any_value(cell) FILTER (field = 'High' AND NOT isnan(cell)) AS high,
       any_value(cell) FILTER (field = 'Low' AND NOT isnan(cell)) AS low,
       any_value(cell) FILTER (field = 'Close' AND NOT isnan(cell)) AS close,
       any_value(cell) FILTER (field = 'Adj Close' AND NOT isnan(cell)) AS adj_close,
       any_value(cell) FILTER (field = 'Volume' AND NOT isnan(cell)) AS volume
FROM (
    SELECT download_id, date, unnest(tickers) AS ticker, unnest(field_names) AS field, unnest(cells) AS cell
    FROM price_matrix
)
GROUP BY ALL

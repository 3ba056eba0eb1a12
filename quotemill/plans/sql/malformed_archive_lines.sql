SELECT line_no, line,
       CASE WHEN len(string_split(line, ',')) <> 8 THEN 'the line does not have 8 cells'
            WHEN NOT regexp_matches(line, '^\d{4}-\d\d-\d\d,') OR try_cast(line[:10] AS DATE) IS NULL
                THEN 'the date is not valid'
            ELSE 'a value is not a number or is too large' END AS problem
FROM price_archive ANTI JOIN read_price_history USING (line_no)
WHERE line NOT IN ('', 'Date,Ticker,Open,High,Low,Close,Adj Close,Volume')

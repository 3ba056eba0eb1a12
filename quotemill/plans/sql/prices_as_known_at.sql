WITH known AS (
    SELECT * EXCLUDE (id) FROM raw_price_stream
    WHERE received_at <= TIMESTAMPTZ '2024-01-01 00:00:00+00'
    QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY received_at DESC, id DESC) = 1
)
SELECT known.*,
       (known.open, known.high, known.low, known.close, known.adj_close, known.volume)
       IS DISTINCT FROM (today.open, today.high, today.low, today.close, today.adj_close, today.volume) AS revised_later
FROM known JOIN silver_prices AS today ON known.ticker IS NOT DISTINCT FROM today.ticker AND known.date = today.date

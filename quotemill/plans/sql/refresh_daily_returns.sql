WITH known AS (
    SELECT * FROM raw_price_stream
    WHERE received_at < TIMESTAMPTZ '2024-07-01 00:00:00+00'
    QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY received_at DESC, id DESC) = 1
), earlier AS (
    SELECT ticker, date, close,
           (close - lag(close) OVER history) / nullif(lag(close) OVER history, 0) AS daily_return,
           (lead(close) OVER history - close) / nullif(close, 0) AS next_1d_return,
           (lead(close, 5) OVER history - close) / nullif(close, 0) AS next_5d_return
    FROM known
    WINDOW history AS (PARTITION BY ticker ORDER BY date)
), changed AS (
    SELECT ticker, date, close, daily_return, next_1d_return, next_5d_return FROM daily_returns
    EXCEPT SELECT * FROM earlier
)
SELECT changed.ticker, changed.date, CASE WHEN known.id IS NULL THEN 'inserted' ELSE 'updated' END AS change_type,
       changed.* EXCLUDE (ticker, date)
FROM changed LEFT JOIN known ON known.ticker IS NOT DISTINCT FROM changed.ticker AND known.date = changed.date

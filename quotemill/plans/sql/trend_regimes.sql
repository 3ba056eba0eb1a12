WITH islands AS (
    SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY date)
              - row_number() OVER (PARTITION BY ticker, trend_signal ORDER BY date) AS island
    FROM momentum_signals
    WHERE ticker IS NOT NULL
)
SELECT ticker, min(date) AS start_date, max(date) AS end_date, trend_signal, count(*) AS days,
       last(close ORDER BY date) / nullif(first(close ORDER BY date), 0) - 1 AS price_change,
       lead(trend_signal) OVER (PARTITION BY ticker ORDER BY min(date)) AS next_signal
FROM islands
GROUP BY ticker, trend_signal, island

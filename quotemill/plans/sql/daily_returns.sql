SELECT ticker, date, open, high, low, close, adj_close, volume, lag(close) OVER history AS prev_close,
       (close - lag(close) OVER history) / nullif(lag(close) OVER history, 0) AS daily_return,
       (lead(close) OVER history - close) / nullif(close, 0) AS next_1d_return,
       (lead(close, 5) OVER history - close) / nullif(close, 0) AS next_5d_return
FROM silver_prices
WINDOW history AS (PARTITION BY ticker ORDER BY date)

WITH entrants AS (
    SELECT date, close / lag(close, 20) OVER history - 1 AS momentum,
           CASE WHEN lead(close, 5) OVER history > 0 THEN lead(close, 5) OVER history / close - 1 END AS next_5d_return
    FROM silver_prices
    WHERE ticker IS NOT NULL
    WINDOW history AS (PARTITION BY ticker ORDER BY date)
    QUALIFY close > 0 AND lag(close, 20) OVER history > 0
), ranked AS (
    SELECT *, rank() OVER (PARTITION BY date ORDER BY momentum) - 1 AS below, count(*) OVER (PARTITION BY date) AS n
    FROM entrants
)
SELECT date, (5 * below // n + 1)::INTEGER AS quintile, count(*) AS tickers, avg(momentum) AS avg_momentum,
       avg(next_5d_return) AS avg_next_5d_return
FROM ranked
GROUP BY ALL

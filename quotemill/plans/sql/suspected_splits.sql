WITH steps AS (
    SELECT ticker, date, lag(close / adj_close) OVER history / (close / adj_close) AS split_ratio,
           close / lag(close) OVER history - 1 AS close_change, abs(ln(split_ratio)) >= ln(1.2) AS jumps
    FROM silver_prices
    WHERE ticker IS NOT NULL AND close > 0 AND adj_close > 0
    WINDOW history AS (PARTITION BY ticker ORDER BY date)
)
SELECT * EXCLUDE (jumps)
FROM steps
QUALIFY list(jumps) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN 1 PRECEDING AND 1 FOLLOWING)
    = [false, true, false]

WITH islands AS (
    SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY date)
              - row_number() OVER (PARTITION BY ticker, close ORDER BY date) AS island
    FROM silver_prices
    WHERE ticker IS NOT NULL AND close IS NOT NULL
)
SELECT ticker, min(date) AS start_date, max(date) AS end_date, count(*) AS days, close
FROM islands
GROUP BY ticker, close, island
HAVING count(*) >= 10

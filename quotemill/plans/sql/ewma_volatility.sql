WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY date) AS position FROM clean_returns
)
SELECT ticker, today.date, today.daily_return,
       sqrt(252 * sum(
           CASE WHEN past.position = 1 THEN 1 ELSE 0.06 END
           * pow(0.94, today.position - past.position) * pow(past.daily_return, 2)
       )) AS ewma_vol
FROM numbered AS today JOIN numbered AS past USING (ticker)
WHERE past.position <= today.position
GROUP BY ALL

WITH closes AS (
    SELECT ticker, date, close, max(close) OVER (PARTITION BY ticker ORDER BY date) AS peak
    FROM silver_prices
    WHERE ticker IS NOT NULL AND close > 0
), troughs AS (
    SELECT ticker, peak, close / peak - 1 AS drawdown, CASE WHEN close < peak THEN date END AS trough_date
    FROM closes
    QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY drawdown, date) = 1
)
SELECT ticker, drawdown AS max_drawdown,
       min(date) FILTER (date <= trough_date AND close = troughs.peak) AS peak_date, trough_date,
       min(date) FILTER (date > trough_date AND close >= troughs.peak) AS recovery_date
FROM troughs JOIN closes USING (ticker)
GROUP BY ALL

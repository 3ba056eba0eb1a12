WITH spans AS (
    SELECT ticker, date, close, list(close) OVER (PARTITION BY ticker ORDER BY date ROWS 60 PRECEDING) AS span
    FROM silver_prices
), excesses AS (
    SELECT *, close::DECIMAL(30, 6) * list_count(span[-20:]) - list_sum(span[-20:]) AS excess_20,
           close::DECIMAL(30, 6) * list_count(span[-60:]) - list_sum(span[-60:]) AS excess_60
    FROM spans
    WHERE list_count([span[-6], span[-21], span[-61]]) = 3
)
SELECT ticker, date, close,
       round(close / nullif(span[-6], 0) - 1, 6) AS momentum_5d,
       round(close / nullif(span[-21], 0) - 1, 6) AS momentum_20d,
       round(close / nullif(span[-61], 0) - 1, 6) AS momentum_60d,
       round(excess_20 / nullif(list_sum(span[-20:]), 0), 6) AS dist_pct_from_ma20,
       round(excess_60 / nullif(list_sum(span[-60:]), 0), 6) AS dist_pct_from_ma60,
       coalesce(
           CASE WHEN sign(excess_20) = sign(excess_60) THEN 'STRONG_' ELSE 'WEAK_' END
           || CASE sign(excess_20) WHEN 1 THEN 'UPTREND' WHEN -1 THEN 'DOWNTREND' END,
           'NEUTRAL'
       ) AS trend_signal
FROM excesses

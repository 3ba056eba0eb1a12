WITH spans AS (
    SELECT ticker, date, close, list(daily_return) OVER (PARTITION BY ticker ORDER BY date ROWS 59 PRECEDING) AS span
    FROM daily_returns
)
SELECT ticker, date, close,
       round(sqrt(252 * list_var_samp(span[-20:])), 6) AS annualized_vol_20d,
       round(sqrt(252 * list_var_samp(span)), 6) AS annualized_vol_60d,
       round(252 * list_avg(span[-20:]), 6) AS annualized_return_20d
FROM spans
WHERE list_count(span[-20:]) >= 2

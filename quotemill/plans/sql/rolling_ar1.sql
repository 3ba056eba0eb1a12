WITH pairs AS (
    SELECT ticker, date, close, daily_return AS y, lag(daily_return) OVER (PARTITION BY ticker ORDER BY date) AS x
    FROM daily_returns
    WHERE daily_return IS NOT NULL
)
SELECT ticker, date, close, y AS daily_return,
       CASE WHEN regr_sxx(y, x) OVER past > 0 THEN round(regr_intercept(y, x) OVER past, 8) END AS alpha_ar1,
       CASE WHEN regr_sxx(y, x) OVER past > 0 THEN round(regr_slope(y, x) OVER past, 8) END AS beta_ar1,
       CASE WHEN regr_sxx(y, x) OVER past > 0 AND regr_syy(y, x) OVER past > 0
            THEN round(regr_r2(y, x) OVER past, 6) END AS r_squared_ar1,
       count(x) OVER past AS n_obs
FROM pairs
WINDOW past AS (PARTITION BY ticker ORDER BY date ROWS 60 PRECEDING EXCLUDE CURRENT ROW)
QUALIFY n_obs >= 20

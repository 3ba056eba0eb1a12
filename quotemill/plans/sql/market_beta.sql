SELECT ticker, year(date)::INTEGER AS year, count(*) AS n_obs,
       CASE WHEN min(x) < max(x) THEN regr_intercept(y, x) END AS alpha,
       CASE WHEN min(x) < max(x) THEN regr_slope(y, x) END AS beta,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN regr_r2(y, x) END AS r_squared
FROM (SELECT ticker, date, daily_return AS y, avg(daily_return) OVER (PARTITION BY date) AS x FROM clean_returns)
GROUP BY ALL
HAVING count(*) >= 20

SELECT CASE WHEN grouping(sector) = 0 THEN 'sector' ELSE 'market' END
       || CASE WHEN grouping(quarter) = 0 THEN '_quarter' WHEN grouping(year) = 0 THEN '_year' ELSE '' END AS level,
       sector, year, quarter, count(*) AS n_returns, count(DISTINCT ticker) AS tickers, avg(daily_return) AS avg_return,
       stddev_samp(daily_return) AS std_return, avg((daily_return > 0)::INTEGER) AS up_share
FROM (
    SELECT *, year(date)::INTEGER AS year, quarter(date)::INTEGER AS quarter
    FROM clean_returns LEFT JOIN dim_ticker USING (ticker)
)
GROUP BY ROLLUP (sector), ROLLUP (year, quarter)
HAVING count(*) > 0

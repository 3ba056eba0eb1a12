SELECT sector, year(date) AS year, quarter(date) AS quarter, avg(level) AS avg_close,
       sum(shares)::BIGINT AS total_volume, avg(spread) AS avg_volatility, avg(members) AS avg_ticker_count
FROM (
    SELECT sector, date, avg(close) AS level, sum(volume) AS shares,
           stddev_samp(close) AS spread, count(ticker) AS members
    FROM silver_prices LEFT JOIN dim_ticker USING (ticker)
    GROUP BY ALL
)
GROUP BY ALL

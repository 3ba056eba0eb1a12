SELECT date AS trade_date, count(ticker) AS number_of_tickers,
       round(sum(close) * 10000 / nullif(count(close), 0)) / 10000 AS avg_close, sum(volume)::BIGINT AS total_volume
FROM silver_prices
GROUP BY ALL

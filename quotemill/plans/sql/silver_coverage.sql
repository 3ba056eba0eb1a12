SELECT CASE WHEN grouping(ticker) = 1 THEN 'all' ELSE 'ticker' END AS scope, ticker,
       count(*) FILTER (dataset = 'price') AS price_rows,
       count(DISTINCT ticker) FILTER (dataset = 'price') AS price_tickers,
       count(DISTINCT date) AS price_days,
       count(*) FILTER (dataset = 'statement') AS statement_rows,
       count(*) FILTER (dataset = 'call') AS calls,
       count(polarity) AS scored_calls
FROM (
    SELECT 'price' AS dataset, ticker, date, NULL AS polarity FROM silver_prices
    UNION ALL SELECT 'statement', ticker, NULL, NULL FROM silver_fundamentals
    UNION ALL SELECT 'call', ticker, NULL, sentiment_polarity FROM score_sentiment
)
GROUP BY ROLLUP (ticker)

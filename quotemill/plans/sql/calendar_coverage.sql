WITH counted AS (
    SELECT *,
           CASE WHEN is_trading_day THEN row_number() OVER (PARTITION BY is_trading_day ORDER BY date) - 1 END::INTEGER
               AS trading_day_offset,
           (SELECT count(ticker) FROM silver_prices WHERE date = market_calendar.date AND close IS NOT NULL) AS tickers
    FROM market_calendar
    WHERE date BETWEEN (SELECT min(date) FROM silver_prices) AND (SELECT max(date) FROM silver_prices)
)
SELECT *, CASE WHEN is_trading_day AND tickers = 0 THEN 'no_prices'
               WHEN NOT is_trading_day AND tickers > 0 THEN 'prices_on_closed_day' END AS finding
FROM counted

SELECT day.ticker, day.date AS price_date,
       period.* EXCLUDE (ticker, eps, book_value_per_share, period_date)
FROM silver_prices AS day
ASOF LEFT JOIN quarterly_fundamentals AS period ON day.ticker = period.ticker AND day.date >= period.period_date

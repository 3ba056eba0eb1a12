SELECT * EXCLUDE (book_value_per_share, period_date)
FROM quarterly_fundamentals
WHERE ticker = 'ZQXA' AND year(fiscal_date) >= 2018

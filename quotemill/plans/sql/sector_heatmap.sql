WITH placed AS (
    SELECT *, date_trunc('month', date)::DATE AS month_start,
           (SELECT last(sector ORDER BY report_date, record_id) FROM profile_history
            WHERE ticker = day.ticker AND report_date <= day.date) AS sector
    FROM clean_returns AS day
), days AS (
    SELECT sector, month_start, date, avg(daily_return) AS mean, list(ticker) AS members FROM placed GROUP BY ALL
)
SELECT sector, month_start, product(1 + mean) - 1 AS monthly_return, count(*) AS days,
       list_unique(flatten(list(members)))::BIGINT AS tickers
FROM days
GROUP BY ALL

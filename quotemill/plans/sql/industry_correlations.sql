-- The correlation of every two tickers of an industry that share 60 days and vary on them.
WITH members AS (
    SELECT * FROM clean_returns JOIN read_company_profiles USING (ticker)
)
SELECT own.ticker, other.ticker AS peer, industry, count(*) AS shared_days,
       corr(own.daily_return, other.daily_return) AS correlation
FROM members AS own JOIN members AS other USING (industry, date)
WHERE own.ticker <> other.ticker
GROUP BY ALL
HAVING count(*) >= 60
   AND min(own.daily_return) < max(own.daily_return) AND min(other.daily_return) < max(other.daily_return)

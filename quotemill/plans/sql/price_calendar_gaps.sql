WITH market_days AS (
    SELECT date, row_number() OVER (ORDER BY date) AS day_no
    FROM dim_date
    WHERE is_trading_day AND date IN (SELECT date FROM raw_price_stream)
), listings AS (
    SELECT ticker, min(date) AS listed, max(date) AS delisted
    FROM silver_prices
    WHERE ticker IS NOT NULL AND close IS NOT NULL
    GROUP BY ticker
), missed AS (
    SELECT ticker, date, received_at, day_no - row_number() OVER (PARTITION BY ticker ORDER BY date) AS gap
    FROM listings JOIN market_days ON date BETWEEN listed AND delisted LEFT JOIN silver_prices USING (ticker, date)
    WHERE close IS NULL
)
SELECT ticker, min(date) AS gap_start, max(date) AS gap_end, count(*) AS missing_days, count(received_at) AS null_rows
FROM missed
GROUP BY ticker, gap

WITH abnormal AS (
    SELECT ticker, date, daily_return - avg(daily_return) OVER (PARTITION BY date) AS excess,
           row_number() OVER (PARTITION BY ticker ORDER BY date) AS position
    FROM clean_returns
), offsets AS (
    SELECT sentiment_bucket, (nearby.position - call_day.position)::INTEGER AS day_offset,
           count(*) AS n_events, avg(nearby.excess) AS avg_abnormal_return
    FROM call_buckets
    JOIN abnormal AS call_day ON call_day.ticker = call_buckets.ticker AND call_day.date = event_date
    JOIN abnormal AS nearby ON nearby.ticker = call_day.ticker AND abs(nearby.position - call_day.position) <= 5
    GROUP BY ALL
)
SELECT *,
       sum(avg_abnormal_return) OVER (PARTITION BY sentiment_bucket ORDER BY day_offset) AS cumulative_abnormal_return
FROM offsets

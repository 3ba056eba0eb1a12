SELECT sentiment_bucket, count(*) AS transcript_count,
       round(avg(next_1d_return), 6) AS avg_1d_return, round(avg(next_5d_return), 6) AS avg_5d_return,
       round(stddev_samp(next_1d_return), 6) AS std_1d_return, round(avg(sentiment_subjectivity), 4) AS avg_subjectivity
FROM earnings_reaction JOIN call_buckets USING (ticker, event_date)
GROUP BY ALL

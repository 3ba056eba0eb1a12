SELECT ticker, event_date, call_id, sentiment_polarity, sentiment_bucket,
       close AS close_on_event, volume AS volume_on_event
FROM first_call_takes
JOIN score_sentiment USING (ticker, event_date)
LEFT JOIN call_buckets USING (ticker, event_date)
LEFT JOIN (SELECT *, date AS event_date FROM silver_prices) USING (ticker, event_date)

-- The sentiment bucket of each call that has a score.
SELECT ticker, event_date,
       CASE WHEN abs(sentiment_polarity) <= 0.2 THEN 'NEUTRAL' WHEN sentiment_polarity > 0 THEN 'POSITIVE'
            ELSE 'NEGATIVE' END AS sentiment_bucket
FROM score_sentiment
WHERE sentiment_polarity IS NOT NULL

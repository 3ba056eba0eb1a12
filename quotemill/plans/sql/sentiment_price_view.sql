SELECT * EXCLUDE (sentiment_subjectivity) RENAME (event_date AS transcript_date, sentiment_polarity AS sentiment_score)
FROM earnings_reaction

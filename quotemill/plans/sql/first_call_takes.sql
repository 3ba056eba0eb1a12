-- The first take of each call that names a ticker and a valid day.
SELECT symbol AS ticker,
       CASE WHEN regexp_full_match(date[:10], '\d{4}-\d\d-\d\d') THEN try_cast(date[:10] AS DATE) END AS event_date,
       call_id, content
FROM call_transcripts
WHERE ticker IS NOT NULL AND event_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY ticker, event_date ORDER BY call_id) = 1

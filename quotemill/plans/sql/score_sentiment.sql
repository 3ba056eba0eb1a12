WITH tokens AS (
    SELECT call_id, lower(unnest(words)) AS word, generate_subscripts(words, 1) AS position
    FROM (SELECT call_id, regexp_extract_all(content, '\pL+') AS words FROM first_call_takes)
), weighed AS (
    SELECT call_id, kind, polarity, subjectivity,
           CASE WHEN lag(kind) OVER speech = 'intensifier' THEN lag(intensity) OVER speech ELSE 1 END AS strength,
           CASE WHEN lag(kind) OVER speech = 'negator' THEN -0.5
                WHEN lag(kind) OVER speech = 'intensifier' AND lag(kind, 2) OVER speech = 'negator' THEN -0.5
                ELSE 1 END AS direction
    FROM tokens LEFT JOIN sentiment_lexicon USING (word)
    WINDOW speech AS (PARTITION BY call_id ORDER BY position)
), means AS (
    SELECT call_id, avg(polarity * strength * direction) AS polarity, avg(subjectivity * strength) AS subjectivity
    FROM weighed
    WHERE kind = 'term'
    GROUP BY call_id
), calls AS (
    SELECT *, regexp_matches(content, '[^\t-\r\x85\pZ]') AS has_text FROM first_call_takes
)
SELECT ticker, event_date,
       CASE WHEN has_text THEN least(greatest(coalesce(polarity, 0), -1), 1) END AS sentiment_polarity,
       CASE WHEN has_text THEN least(greatest(coalesce(subjectivity, 0), 0), 1) END AS sentiment_subjectivity
FROM calls LEFT JOIN means USING (call_id)

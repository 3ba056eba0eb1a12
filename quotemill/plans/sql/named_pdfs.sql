-- Each delivery that is named like a call's PDF.
SELECT *, regexp_extract(path, '([^/]*)_([^/_]*)\.pdf$', 1) AS ticker,
       regexp_extract(path, '([^/]*)_([^/_]*)\.pdf$', 2) AS date_text,
       CASE WHEN regexp_full_match(date_text, '\d{4}-\d\d-\d\d') THEN try_cast(date_text AS DATE) END AS event_date
FROM transcript_files
WHERE regexp_matches(path, '_[^/]*\.pdf$')

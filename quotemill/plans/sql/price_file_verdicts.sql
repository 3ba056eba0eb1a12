-- Each delivery that is named like a price file, and whether it loads.
SELECT file_id, path, modified_at, md5(content) AS file_hash,
       regexp_extract(path, '(^|/)price_([^/]*)\.csv$', 2) AS day,
       CASE WHEN regexp_full_match(day, '\d{4}-\d\d-\d\d') THEN try_cast(day AS DATE) END AS date,
       date IS NOT NULL
       AND file_id IN (
           SELECT file_id FROM csv_records
           WHERE source = 'price' AND line_no = 0 AND NOT open_quote AND list_contains(cells, 'Ticker')
       )
       AND file_id NOT IN (SELECT file_id FROM price_file_lines WHERE NOT is_sound) AS loads
FROM price_files
WHERE regexp_matches(path, '(^|/)price_[^/]*\.csv$')

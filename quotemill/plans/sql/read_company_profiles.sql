WITH entries AS (
    SELECT path[10:-22] AS ticker, line_no,
           regexp_replace(cells[1], '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS name,
           regexp_replace(nullif(cells[2], ''), '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS value
    FROM csv_records
    WHERE source = 'profile' AND NOT open_quote AND regexp_full_match(path, 'profiles/[^/]+_profile_metadata\.csv')
)
SELECT ticker,
       last(value ORDER BY line_no) FILTER (name = 'shortName') AS company_name,
       last(value ORDER BY line_no) FILTER (name = 'sector') AS sector,
       last(value ORDER BY line_no) FILTER (name = 'industry') AS industry
FROM entries
GROUP BY ticker
HAVING list_has_all(list(name), ['shortName', 'sector', 'industry'])

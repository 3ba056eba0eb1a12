WITH named AS (
    SELECT *, string_split(path, '/') AS folders, string_split(folders[-1][:-5], '_') AS parts,
           split_part(regexp_replace(split_part(content, chr(10), 1), '\r$', ''), ',', 2) AS heading
    FROM statement_files
    WHERE path LIKE '%.csv'
)
SELECT file_id,
       CASE WHEN folders[1] = 'archive' THEN array_to_string(parts[:-3], '_') ELSE folders[2] END AS ticker,
       CASE WHEN folders[1] = 'archive' THEN parts[-2] ELSE array_to_string(parts[:-2], '_') END AS report_type,
       parts[-1] AS freq,
       CASE WHEN regexp_full_match(heading, '\d{4}-\d\d-\d\d') THEN try_cast(heading AS DATE) END AS fiscal_date,
       path AS file_path, modified_at AS received_at
FROM named
WHERE (folders[1] = 'fundamentals' AND len(folders) = 3 AND len(parts) >= 2)
   OR (folders[1] = 'archive' AND len(folders) = 2 AND len(parts) >= 3 AND NOT contains(path, 'profile_metadata'))

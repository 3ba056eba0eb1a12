-- The non-empty records of every delivered CSV file, numbered from 0, as lists of unquoted cells.
-- A quote that is never closed takes in the rest of its file.
WITH texts AS (
    SELECT 'price' AS source, file_id, path, content FROM price_files
    UNION ALL SELECT 'fundamental', file_id, path, content FROM statement_files
    UNION ALL SELECT 'profile', NULL, path, content FROM profile_files
), split AS (
    SELECT source, file_id, path,
           NOT regexp_full_match(content || chr(10), '(("([^"]|"")*"([^",\n][^,\n]*)?|[^",\n][^,\n]*|)[,\n])*')
               AS open_quote,
           [line FOR line IN regexp_extract_all(
               content || chr(10), '("([^"]|"")*"?)?[^,\n]*(,("([^"]|"")*"?)?[^,\n]*)*\n'
           ) IF NOT regexp_full_match(line, '\r?\n')] AS lines
    FROM texts
), numbered AS (
    SELECT * EXCLUDE (lines), unnest(lines) AS line, generate_subscripts(lines, 1) - 1 AS line_no FROM split
)
SELECT source, file_id, path, open_quote, line_no,
       [CASE WHEN cell LIKE '"%' THEN replace(regexp_replace(cell, '^"(([^"]|"")*)"?', '\1'), '""', '"') ELSE cell END
        FOR cell IN regexp_extract_all(',' || regexp_replace(line, '\r?\n$', ''), ',(("([^"]|"")*"?)?[^,]*)', 1)
       ] AS cells
FROM numbered

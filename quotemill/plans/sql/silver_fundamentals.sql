WITH statement_records AS (
    SELECT * FROM csv_records WHERE source = 'fundamental' AND NOT open_quote
), lines AS (
    SELECT file_id, line.cells, header.cells AS headings
    FROM statement_records AS line JOIN statement_records AS header USING (file_id)
    WHERE header.line_no = 0 AND line.line_no > 0
    QUALIFY max(len(line.cells)) OVER (PARTITION BY file_id) <= len(header.cells)
), placed AS (
    SELECT *, headings[position] AS heading FROM (SELECT *, unnest(range(2, len(headings) + 1)) AS position FROM lines)
)
SELECT ticker, report_type, nullif(cells[1], '') AS metric,
       CASE WHEN regexp_full_match(heading, '\d{4}-\d\d-\d\d') THEN try_cast(heading AS DATE) END AS period_date,
       nullif(cells[position], '') AS value, freq, file_path AS source_file_path, received_at
FROM placed JOIN dedup_fundamental_index USING (file_id)

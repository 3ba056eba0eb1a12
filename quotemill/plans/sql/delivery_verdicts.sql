-- The audit of all deliveries, without the wording of errors.
SELECT 'price' AS source, file_id, path, modified_at,
       (SELECT ticker FROM price_file_lines AS line WHERE line.file_id = file.file_id AND line_no = 1) AS ticker,
       date AS market_date, file_hash, CASE WHEN loads THEN 'SUCCESS' ELSE 'FAILED' END AS status,
       (SELECT count(*) FROM ingest_price_files AS line WHERE line.file_id = file.file_id) AS rows_loaded
FROM price_file_verdicts AS file
UNION ALL
SELECT 'fundamental', file_id, path, modified_at, ticker, fiscal_date, md5(content), 'SUCCESS', 1
FROM index_fundamental_files JOIN statement_files USING (file_id)
UNION ALL
SELECT 'transcript', file_id, path, modified_at, ticker, event_date, md5(content),
       CASE WHEN event_date IS NULL THEN 'FAILED' ELSE 'SUCCESS' END, (event_date IS NOT NULL)::BIGINT
FROM named_pdfs

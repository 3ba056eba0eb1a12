SELECT file_id, ticker, event_date, path AS pdf_path, md5(content) AS text_hash, modified_at AS received_at
FROM named_pdfs
WHERE event_date IS NOT NULL

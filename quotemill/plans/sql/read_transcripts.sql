SELECT ticker, event_date, file_id IS NOT NULL AS found, file_id,
       octet_length(file.content) AS byte_count, md5(file.content) AS content_md5
FROM first_call_takes
LEFT JOIN transcript_files AS file ON path = 'transcripts/' || ticker || '_' || event_date || '.pdf'
QUALIFY row_number() OVER (PARTITION BY ticker, event_date ORDER BY modified_at DESC, file_id DESC) = 1

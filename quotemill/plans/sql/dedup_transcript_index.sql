SELECT *
FROM index_transcript_files
QUALIFY row_number() OVER (PARTITION BY ticker, event_date ORDER BY received_at DESC, file_id DESC) = 1

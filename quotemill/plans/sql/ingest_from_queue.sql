WITH notices AS (
    SELECT id, msg_type, filepath FROM queue_notices WHERE status = 'PENDING'
), newest AS (
    SELECT source, source || '_file' AS msg_type, path AS filepath, file_id
    FROM (
        SELECT 'price' AS source, file_id, path, modified_at FROM price_files
        UNION ALL SELECT 'fundamental', file_id, path, modified_at FROM statement_files
        UNION ALL SELECT 'transcript', file_id, path, modified_at FROM transcript_files
    )
    QUALIFY row_number() OVER (PARTITION BY source, path ORDER BY modified_at DESC, file_id DESC) = 1
), outcomes AS (
    SELECT id, msg_type, filepath, coalesce(rows_loaded, 0) AS rows_loaded,
           CASE WHEN filepath IS NULL THEN 'bad_payload'
                WHEN coalesce(msg_type, '') NOT IN ('price_file', 'fundamental_file', 'transcript_file')
                    THEN 'unknown_type'
                WHEN file_id IS NULL THEN 'missing_file'
                WHEN status IS DISTINCT FROM 'SUCCESS' THEN 'bad_file' END AS reason
    FROM notices LEFT JOIN newest USING (msg_type, filepath) LEFT JOIN delivery_verdicts USING (source, file_id)
)
SELECT id, msg_type, filepath, CASE WHEN reason IS NULL THEN 'DONE' ELSE 'FAILED' END AS status, reason, rows_loaded
FROM outcomes

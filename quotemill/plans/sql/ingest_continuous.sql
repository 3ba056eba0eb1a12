SELECT source, path, count(*) AS attempts, count(*) FILTER (status = 'FAILED') AS failures,
       sum(rows_loaded)::BIGINT AS rows_loaded, max(modified_at) AS last_modified_at,
       last(status ORDER BY modified_at, file_id) AS last_status,
       last(file_hash ORDER BY modified_at, file_id) AS last_file_hash
FROM delivery_verdicts
GROUP BY source, path

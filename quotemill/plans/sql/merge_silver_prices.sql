SELECT ticker, date, open, high, low, close, adj_close, volume, received_at,
       CASE WHEN file_id IS NULL THEN 'kept'
            WHEN bool_or(file_id IS NULL) OVER (PARTITION BY ticker, date) THEN 'updated'
            ELSE 'inserted' END AS action
FROM (SELECT * FROM silver_prices UNION ALL BY NAME SELECT * FROM ingest_price_files)
QUALIFY row_number() OVER (
    PARTITION BY ticker, date ORDER BY received_at DESC, file_id DESC NULLS LAST, line_no DESC
) = 1

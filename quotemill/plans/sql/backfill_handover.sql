WITH prices AS (
    SELECT ticker, date, close, date::TIMESTAMPTZ AS received_at, NULL AS file_id, line_no
    FROM read_price_history
    WHERE date BETWEEN DATE '2004-01-02' AND DATE '2024-12-30'
    UNION ALL SELECT ticker, date, close, received_at, file_id, line_no FROM ingest_price_files
), newest AS (
    SELECT * FROM prices
    QUALIFY row_number() OVER (
        PARTITION BY ticker, date ORDER BY received_at DESC, file_id DESC NULLS LAST, line_no DESC
    ) = 1
), counted AS (
    SELECT 'price' AS source, date AS market_date, 1 AS loaded FROM prices
    UNION ALL SELECT 'transcript', event_date, 1 FROM index_transcript_files
    UNION ALL SELECT 'fundamental', fiscal_date, 1 FROM index_fundamental_files
    UNION ALL BY NAME SELECT source, market_date, 1 AS audited FROM delivery_verdicts WHERE status = 'SUCCESS'
    UNION ALL BY NAME SELECT 'price' AS source, date AS market_date, 1 AS kept, close FROM newest
)
SELECT source, market_date, count(loaded) AS bronze_rows, count(audited) AS files_audited,
       nullif(count(kept), 0) AS silver_rows, sum(close) AS close_sum
FROM counted
GROUP BY source, market_date
HAVING bronze_rows > 0

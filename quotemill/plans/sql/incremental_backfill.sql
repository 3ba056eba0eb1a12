SELECT source, market_date, count(*) AS row_count,
       CASE WHEN source = 'fundamental' OR market_date <= DATE '2024-01-31' THEN 1 ELSE 2 END AS run_no
FROM (
    SELECT 'price' AS source, date AS market_date FROM read_price_history
    UNION ALL SELECT 'transcript', event_date FROM index_transcript_files
    UNION ALL SELECT 'fundamental', fiscal_date FROM index_fundamental_files
)
WHERE source = 'fundamental' OR market_date BETWEEN DATE '2024-01-02' AND DATE '2024-12-30'
GROUP BY source, market_date

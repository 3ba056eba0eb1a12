WITH archive AS (
    SELECT * FROM read_price_history
    WHERE ticker IS NOT NULL
    QUALIFY line_no = max(line_no) OVER (PARTITION BY ticker, date)
), silver AS (
    SELECT * FROM silver_prices WHERE ticker IS NOT NULL
)
SELECT ticker, date,
       CASE WHEN received_at IS NULL THEN 'only_archive' WHEN line_no IS NULL THEN 'only_silver'
            WHEN (archive.close, archive.volume) IS DISTINCT FROM (silver.close, silver.volume) THEN 'differs'
       END AS finding,
       archive.close AS archive_close, silver.close AS silver_close,
       archive.volume AS archive_volume, silver.volume AS silver_volume
FROM archive FULL JOIN silver USING (ticker, date)
WHERE finding IS NOT NULL AND ticker IN (SELECT ticker FROM archive)
  AND date BETWEEN (SELECT min(date) FROM archive) AND (SELECT max(date) FROM archive)
  AND date BETWEEN (SELECT min(date) FROM silver) AND (SELECT max(date) FROM silver)

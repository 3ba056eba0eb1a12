WITH counted AS (
    SELECT * FROM profile_history QUALIFY record_id = max(record_id) OVER (PARTITION BY ticker, report_date)
), starts AS (
    SELECT * FROM counted
    WINDOW history AS (PARTITION BY ticker ORDER BY report_date)
    QUALIFY row_number() OVER history = 1
        OR sector IS DISTINCT FROM lag(sector) OVER history OR industry IS DISTINCT FROM lag(industry) OVER history
)
SELECT ticker, company_name, sector, industry, report_date AS valid_from,
       coalesce(next_start - 1, DATE '2099-12-31') AS valid_to, next_start IS NULL AS is_current,
       CASE WHEN report_date >= DATE '2024-01-01' THEN 'inserted' WHEN next_start >= DATE '2024-01-01' THEN 'closed'
            ELSE 'kept' END AS action
FROM (SELECT *, lead(report_date) OVER (PARTITION BY ticker ORDER BY report_date) AS next_start FROM starts)

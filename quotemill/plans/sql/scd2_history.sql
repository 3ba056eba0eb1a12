WITH flagged AS (
    SELECT *, row_number() OVER history = 1
              OR sector IS DISTINCT FROM lag(sector) OVER history
              OR industry IS DISTINCT FROM lag(industry) OVER history AS moved
    FROM profile_history
    WINDOW history AS (PARTITION BY ticker ORDER BY report_date, record_id)
), runs AS (
    SELECT ticker, version, sector, industry, first(company_name ORDER BY report_date, record_id) AS company_name,
           min(report_date) AS first_date, max(report_date) AS last_date
    FROM (
        SELECT *, (sum(moved::INTEGER) OVER (PARTITION BY ticker ORDER BY report_date, record_id))::INTEGER AS version
        FROM flagged
    )
    GROUP BY ALL
)
SELECT ticker, version, company_name, sector, industry, last_date AS valid_from,
       coalesce(lead(first_date) OVER versions - 1, DATE '2099-12-31') AS valid_to,
       lead(first_date) OVER versions IS NULL AS is_current
FROM runs
WINDOW versions AS (PARTITION BY ticker ORDER BY version)

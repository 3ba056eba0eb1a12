WITH covered AS (
    SELECT ticker FROM silver_fundamentals
    UNION SELECT ticker FROM list_tickers WHERE NOT EXISTS (SELECT 1 FROM silver_fundamentals)
)
SELECT *, DATE '2004-01-01' AS valid_from, DATE '2099-12-31' AS valid_to, true AS is_current
FROM (
    SELECT ticker, company_name, sector, industry FROM covered JOIN read_company_profiles USING (ticker)
    UNION ALL
    SELECT ticker, ticker, 'Unknown', 'Unknown' FROM covered ANTI JOIN read_company_profiles USING (ticker)
)

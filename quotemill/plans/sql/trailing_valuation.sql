WITH quarters AS (
    SELECT ticker, period_date, max(number) FILTER (metric IN ('BasicEPS', 'DilutedEPS')) AS eps,
           max(number) FILTER (metric = 'NetIncome') AS income, max(number) FILTER (metric = 'TotalRevenue') AS revenue
    FROM statement_numbers
    WHERE freq = 'quarterly'
    GROUP BY ALL
), latest_four AS (
    SELECT * FROM silver_prices JOIN quarters USING (ticker)
    WHERE period_date <= date AND close > 0
    QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY period_date DESC) <= 4
)
SELECT ticker, date, close, max(period_date) AS fiscal_date,
       CASE WHEN count(eps) = 4 THEN round(sum(eps), 6) END AS ttm_eps,
       CASE WHEN ttm_eps > 0 THEN close / ttm_eps END AS pe_ratio,
       CASE WHEN count(income + revenue) = 4 AND sum(revenue) > 0 THEN sum(income) / sum(revenue) END AS net_margin
FROM latest_four
GROUP BY ticker, date, close
HAVING count(*) = 4 AND max(period_date) - min(period_date) <= 300

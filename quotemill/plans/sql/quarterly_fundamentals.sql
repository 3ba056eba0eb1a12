SELECT ticker, period_date AS fiscal_date, max(report_type) AS report_type, max(freq) AS freq,
       max(number) FILTER (metric = 'TotalRevenue') AS revenue,
       max(number) FILTER (metric = 'NetIncome') AS net_income,
       max(number) FILTER (metric = 'TotalAssets') AS total_assets,
       max(number) FILTER (metric = 'TotalLiabilitiesNetMinorityInterest') AS total_liabilities,
       max(number) FILTER (metric IN ('BasicEPS', 'DilutedEPS')) AS eps,
       max(number) FILTER (metric = 'BookValuePerShare') AS book_value_per_share,
       period_date
FROM statement_numbers
GROUP BY ticker, period_date

SELECT ticker, fiscal_date, period_date AS latest_report_date, revenue, net_income,
       total_assets AS assets, total_liabilities AS liabilities
FROM quarterly_fundamentals
QUALIFY period_date = max(period_date) OVER (PARTITION BY ticker)

SELECT ticker, report_type, metric, period_date, first(value ORDER BY received_at DESC, value DESC NULLS LAST) AS value
FROM silver_fundamentals JOIN list_tickers USING (ticker)
WHERE freq = 'quarterly' AND report_type IN ('income', 'balance', 'cashflow') AND period_date <= DATE '2023-06-30'
GROUP BY ALL

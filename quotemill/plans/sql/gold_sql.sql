SELECT sector, trend_signal, count(*) AS signal_days, count(DISTINCT ticker) AS tickers, max(date) AS last_date
FROM momentum_signals LEFT JOIN dim_ticker USING (ticker)
WHERE date BETWEEN DATE '2023-01-01' AND DATE '2024-12-31'
GROUP BY ALL

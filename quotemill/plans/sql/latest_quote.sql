SELECT ticker, date, close, volume, daily_return
FROM daily_returns
WHERE date BETWEEN DATE '2023-01-01' AND DATE '2024-12-31'
QUALIFY date = max(date) OVER (PARTITION BY ticker)

SELECT * EXCLUDE (prev_close)
FROM daily_returns
WHERE ticker = 'ZQXA' AND date BETWEEN DATE '2023-01-01' AND DATE '2024-06-30'

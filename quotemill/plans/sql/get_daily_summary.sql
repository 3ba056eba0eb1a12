SELECT * FROM market_daily_summary WHERE trade_date BETWEEN DATE '2023-01-01' AND DATE '2024-12-31'

SELECT * FROM market_daily_summary WHERE trade_date = DATE '2024-01-16'

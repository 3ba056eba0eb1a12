SELECT * FROM read_price_history WHERE ticker = 'ZQXA' AND date = DATE '2024-01-16'

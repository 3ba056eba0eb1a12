SELECT * FROM fundamental_history WHERE ticker = 'ZQXA' AND price_date <= DATE '2024-06-30' AND fiscal_date IS NOT NULL

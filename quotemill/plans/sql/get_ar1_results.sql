SELECT * FROM rolling_ar1 WHERE ticker = 'ZQXA' AND date BETWEEN DATE '2023-01-01' AND DATE '2024-12-31'

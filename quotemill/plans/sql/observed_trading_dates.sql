SELECT DISTINCT date FROM read_price_history WHERE date BETWEEN DATE '2024-01-02' AND DATE '2024-12-30'

SELECT ticker, company_name, sector, close AS latest_close, volume AS latest_volume, date AS latest_trade_date
FROM silver_prices LEFT JOIN dim_ticker USING (ticker)
QUALIFY date = max(date) OVER (PARTITION BY ticker)

SELECT *,
       CASE WHEN is_trading_day THEN row_number() OVER (PARTITION BY is_trading_day ORDER BY date) - 1 END::INTEGER
           AS trading_day_offset
FROM market_calendar
WHERE date BETWEEN DATE '2000-01-01' AND DATE '2100-12-31'

-- The returns of known tickers between two positive closes.
SELECT ticker, date, daily_return FROM daily_returns WHERE ticker IS NOT NULL AND close > 0 AND prev_close > 0

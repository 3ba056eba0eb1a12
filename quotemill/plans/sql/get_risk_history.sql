SELECT ticker, date, coalesce(volatility.close, fit.close) AS close,
       volatility.* EXCLUDE (ticker, date, close), fit.* EXCLUDE (ticker, date, close)
FROM get_rolling_volatility AS volatility FULL JOIN get_ar1_results AS fit USING (ticker, date)

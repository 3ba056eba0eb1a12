SELECT day.ticker, day.date, company.sector, day.close, day.daily_return, risk.annualized_vol_20d,
       trend.momentum_20d, trend.trend_signal, fit.beta_ar1, known.fiscal_date, known.revenue, call.sentiment_polarity
FROM daily_returns AS day
LEFT JOIN dim_ticker AS company ON company.ticker = day.ticker
LEFT JOIN rolling_volatility AS risk ON risk.ticker IS NOT DISTINCT FROM day.ticker AND risk.date = day.date
LEFT JOIN momentum_signals AS trend ON trend.ticker IS NOT DISTINCT FROM day.ticker AND trend.date = day.date
LEFT JOIN rolling_ar1 AS fit ON fit.ticker IS NOT DISTINCT FROM day.ticker AND fit.date = day.date
LEFT JOIN fundamental_history AS known ON known.ticker = day.ticker AND known.price_date = day.date
LEFT JOIN earnings_reaction AS call ON call.ticker = day.ticker AND call.event_date = day.date
WHERE day.date BETWEEN DATE '2023-01-01' AND DATE '2024-12-31'

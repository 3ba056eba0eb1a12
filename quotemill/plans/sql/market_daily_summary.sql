SELECT trade_date, number_of_tickers, avg_close,
       (SELECT round(avg(daily_return), 6) FROM daily_returns WHERE date = trade_date) AS avg_return, total_volume
FROM stream_market_summary

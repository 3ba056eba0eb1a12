SELECT *, CASE WHEN row_count > 0 THEN 'OK' ELSE 'EMPTY' END AS status
FROM (
    SELECT 'dim_ticker', 'table', count(*) FROM dim_ticker
    UNION ALL SELECT 'dim_date', 'table', count(*) FROM dim_date
    UNION ALL SELECT 'fact_daily_price', 'table', count(*) FROM daily_returns
    UNION ALL SELECT 'fact_quarterly_fundamentals', 'table', count(*) FROM quarterly_fundamentals
    UNION ALL SELECT 'fact_earnings_transcript', 'table', count(*) FROM earnings_reaction
    UNION ALL SELECT 'fact_rolling_volatility', 'table', count(*) FROM rolling_volatility
    UNION ALL SELECT 'fact_momentum_signals', 'table', count(*) FROM momentum_signals
    UNION ALL SELECT 'fact_ar1_results', 'table', count(*) FROM rolling_ar1
    UNION ALL SELECT 'v_market_daily_summary', 'view', count(*) FROM market_daily_summary
    UNION ALL SELECT 'v_ticker_profile', 'view', count(*) FROM ticker_profile
    UNION ALL SELECT 'v_fundamental_snapshot', 'view', count(*) FROM fundamental_snapshot
    UNION ALL SELECT 'v_fundamental_history', 'view', count(*) FROM fundamental_history
    UNION ALL SELECT 'v_sentiment_price_view', 'view', count(*) FROM sentiment_price_view
    UNION ALL SELECT 'v_sentiment_binned_returns', 'view', count(*) FROM sentiment_binned_returns
    UNION ALL SELECT 'v_sector_rotation', 'view', count(*) FROM sector_rotation
) AS objects (object_name, kind, row_count)

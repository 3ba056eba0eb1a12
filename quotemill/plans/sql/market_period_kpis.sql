SELECT count(*) AS trading_days, last(avg_close ORDER BY trade_date) AS latest_avg_close,
       CASE WHEN count(*) >= 2 THEN (latest_avg_close / nullif(first(avg_close ORDER BY trade_date), 0) - 1) * 100 END
           AS period_change_pct
FROM get_daily_summary

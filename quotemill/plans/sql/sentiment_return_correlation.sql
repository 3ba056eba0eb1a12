WITH points AS (
    SELECT sector, year(event_date)::INTEGER AS year,
           sentiment_polarity AS x, next_1d_return AS y1, next_5d_return AS y5
    FROM earnings_reaction LEFT JOIN dim_ticker USING (ticker)
    WHERE x + y1 + y5 IS NOT NULL
)
SELECT sector, year, count(*) AS calls,
       CASE WHEN min(x) < max(x) AND min(y1) < max(y1) THEN corr(y1, x) END AS corr_1d,
       CASE WHEN min(x) < max(x) AND min(y5) < max(y5) THEN corr(y5, x) END AS corr_5d,
       CASE WHEN min(x) < max(x) THEN regr_slope(y1, x) END AS slope_1d
FROM points
GROUP BY sector, year

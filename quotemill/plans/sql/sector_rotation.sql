SELECT *, rank() OVER (PARTITION BY year, quarter ORDER BY qoq_return DESC NULLS LAST) AS momentum_rank
FROM (
    SELECT *, avg_close / nullif(lag(avg_close) OVER (PARTITION BY sector ORDER BY year, quarter), 0) - 1 AS qoq_return
    FROM sector_quarterly
)

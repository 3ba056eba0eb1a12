WITH RECURSIVE reachable (origin, ticker) AS (
    SELECT DISTINCT ticker, ticker FROM clean_returns
    UNION
    SELECT origin, peer FROM reachable JOIN industry_correlations USING (ticker) WHERE correlation >= 0.8
)
SELECT ticker, min(origin) AS group_ticker, count(*) AS group_size FROM reachable GROUP BY ticker

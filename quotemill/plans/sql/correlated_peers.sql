SELECT ticker, peer, industry,
       (row_number() OVER (PARTITION BY ticker ORDER BY correlation DESC, peer))::INTEGER AS peer_rank,
       shared_days, correlation
FROM industry_correlations
QUALIFY peer_rank <= 5

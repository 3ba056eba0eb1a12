SELECT id, ticker, date, received_at, string_agg(DISTINCT rule_name, ',' ORDER BY rule_name) AS rule_names
FROM broken_price_rules
GROUP BY ALL

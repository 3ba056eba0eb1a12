SELECT 'silver' AS layer, 'price' AS dataset, ticker, date AS business_date, rule_name, issue_details,
       ticker || '|' || date AS record_payload
FROM broken_price_rules
WHERE id IN (SELECT id FROM stream_silver_prices)

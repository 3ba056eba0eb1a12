-- Each received row with each check that it fails.
SELECT id, ticker, date, received_at, rule_name, issue_details
FROM raw_price_stream, LATERAL (VALUES
    ('price_positive', open <= 0, 'open=' || open),
    ('price_positive', high <= 0, 'high=' || high),
    ('price_positive', low <= 0, 'low=' || low),
    ('price_positive', close <= 0, 'close=' || close),
    ('price_positive', adj_close <= 0, 'adj_close=' || adj_close),
    ('volume_non_negative', volume < 0, 'volume=' || volume),
    ('high_gte_low', high < low, 'high=' || high || ' low=' || low),
    ('high_gte_open', high < open, 'high=' || high || ' open=' || open),
    ('high_gte_close', high < close, 'high=' || high || ' close=' || close),
    ('low_lte_open', low > open, 'low=' || low || ' open=' || open),
    ('low_lte_close', low > close, 'low=' || low || ' close=' || close)
) AS checks (rule_name, broken, issue_details)
WHERE broken

SELECT DISTINCT upper(regexp_replace(tickers, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')) AS ticker
FROM ticker_list
WHERE regexp_full_match(ticker, '\pL+')

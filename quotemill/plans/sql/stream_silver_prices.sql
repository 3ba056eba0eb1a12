SELECT ticker, date, id, open, high, low, close, adj_close, volume, received_at,
       count(*) OVER (PARTITION BY ticker, date) AS versions
FROM raw_price_stream
QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY received_at DESC, id DESC) = 1

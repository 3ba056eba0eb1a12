WITH steps AS (
    SELECT *, row_number() OVER arrivals = 1 AS is_first, abs(close - lag(close) OVER arrivals) AS close_change,
           quote IS NOT DISTINCT FROM lag(quote) OVER arrivals AS is_resend
    FROM (SELECT *, struct_pack(open, high, low, close, adj_close, volume) AS quote FROM raw_price_stream)
    WINDOW arrivals AS (PARTITION BY ticker, date ORDER BY received_at, id)
)
SELECT ticker, count(*) AS deliveries, count(DISTINCT date) AS days, count(*) FILTER (is_resend) AS resends,
       count(*) FILTER (NOT is_first AND NOT is_resend) AS corrections,
       count(*) FILTER (is_first AND make_timestamp(epoch_us(received_at))::DATE > date) AS late_days,
       max(close_change)::DECIMAL(18, 6) AS max_close_change
FROM steps
GROUP BY ticker

SELECT to_timestamp(floor(epoch(received_at) / 3600) * 3600) AS hour_start, count(*) AS rows_received,
       count(*) FILTER (delay > 0) AS late_rows, count(*) FILTER (ticker IS NULL OR close IS NULL) AS unusable_rows,
       max(delay)::INTEGER AS max_delay_days
FROM (SELECT *, make_timestamp(epoch_us(received_at))::DATE - date AS delay FROM raw_price_stream)
GROUP BY ALL

SELECT file_id, line_no, ticker, date, open, high, low, close, adj_close, volume, modified_at AS received_at
FROM price_file_lines JOIN price_file_verdicts USING (file_id)
WHERE loads

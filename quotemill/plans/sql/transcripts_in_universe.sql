SELECT ticker, event_date, call_id, ticker || '_' || event_date || '.pdf' AS file_name,
       regexp_replace(content, '[^\x00-\xFF]', '', 'g') AS text
FROM first_call_takes JOIN clean_ticker_universe USING (ticker)

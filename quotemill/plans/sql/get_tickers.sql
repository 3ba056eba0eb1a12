SELECT * FROM dim_ticker WHERE is_current AND sector = 'Computing'

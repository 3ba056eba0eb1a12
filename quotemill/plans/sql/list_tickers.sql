SELECT DISTINCT tickers AS ticker FROM ticker_list WHERE tickers IS NOT NULL

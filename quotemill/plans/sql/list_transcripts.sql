SELECT DISTINCT path, ticker, date_text FROM named_pdfs WHERE date_text LIKE '2024%'

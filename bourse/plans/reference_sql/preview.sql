SELECT company, trade_date, open, close FROM panel ORDER BY company, trade_date LIMIT 5

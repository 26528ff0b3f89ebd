SELECT company, trade_date, close, adj_close FROM bronze WHERE adj_close < 0

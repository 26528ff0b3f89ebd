SELECT company, trade_date, open, high, low, close, adj_close, volume, industry, market_cap,
       high_52w, low_52w, sma_50, sma_200
FROM bronze

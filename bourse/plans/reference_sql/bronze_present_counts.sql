SELECT column_name, CAST(present AS BIGINT) AS present FROM (
  UNPIVOT (SELECT count(company) AS company, count(trade_date) AS trade_date, count(open) AS open,
     count(high) AS high, count(low) AS low, count(close) AS close, count(adj_close) AS adj_close,
     count(volume) AS volume, count(industry) AS industry, count(market_cap) AS market_cap,
     count(high_52w) AS high_52w, count(low_52w) AS low_52w, count(sma_50) AS sma_50,
     count(sma_200) AS sma_200
   FROM bronze)
  ON COLUMNS(*) INTO NAME column_name VALUE present)

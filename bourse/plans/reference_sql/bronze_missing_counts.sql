SELECT column_name, CAST(missing AS BIGINT) AS missing FROM (
  UNPIVOT (SELECT count(*) FILTER (company IS NULL) AS company, count(*) FILTER (trade_date IS NULL) AS trade_date,
     count(*) FILTER (open IS NULL) AS open, count(*) FILTER (high IS NULL) AS high,
     count(*) FILTER (low IS NULL) AS low, count(*) FILTER (close IS NULL) AS close,
     count(*) FILTER (adj_close IS NULL) AS adj_close, count(*) FILTER (volume IS NULL) AS volume,
     count(*) FILTER (industry IS NULL) AS industry, count(*) FILTER (market_cap IS NULL) AS market_cap,
     count(*) FILTER (high_52w IS NULL) AS high_52w, count(*) FILTER (low_52w IS NULL) AS low_52w,
     count(*) FILTER (sma_50 IS NULL) AS sma_50, count(*) FILTER (sma_200 IS NULL) AS sma_200
   FROM bronze)
  ON COLUMNS(*) INTO NAME column_name VALUE missing)

SELECT DISTINCT fetch_id, ticker, trade_date, reason FROM (
  SELECT *, CASE
    WHEN open IS NULL OR NOT isfinite(open) OR high IS NULL OR NOT isfinite(high) OR low IS NULL OR NOT isfinite(low)
      OR close IS NULL OR NOT isfinite(close) OR adj_close IS NULL OR NOT isfinite(adj_close) THEN 'missing_price'
    WHEN open = 0 THEN 'zero_open'
    WHEN high < low THEN 'high_below_low'
    WHEN adj_close < 0 THEN 'negative_adj_close'
    WHEN volume IS NULL THEN 'missing_volume'
    WHEN dayofweek(trade_date) IN (0, 6) THEN 'weekend_date'
  END AS reason
  FROM bar_fetches
) WHERE reason IS NOT NULL

-- Current bars of listed tickers with 2000-01-01 <= trade_date < 2024-12-15, values as landed.
SELECT ticker, trade_date, open, high, low, close, adj_close, volume
FROM (
  SELECT *, row_number() OVER (PARTITION BY ticker, trade_date ORDER BY fetched_at DESC, fetch_id DESC) AS rn
  FROM bar_fetches
  WHERE ticker IN (SELECT DISTINCT upper(regexp_replace(ticker, '^\s+|\s+$', '', 'g')) FROM universe)
    AND trade_date >= DATE '2000-01-01' AND trade_date < DATE '2024-12-15'
) WHERE rn = 1

-- Newest delivery of every (ticker, trade_date): latest fetched_at, then largest fetch_id.
SELECT ticker, trade_date, open, high, low, close, adj_close, volume, fetch_id, fetched_at
FROM (
  SELECT *, row_number() OVER (PARTITION BY ticker, trade_date ORDER BY fetched_at DESC, fetch_id DESC) AS rn
  FROM bar_fetches
) WHERE rn = 1

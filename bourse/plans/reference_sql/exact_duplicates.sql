SELECT fetch_id, ticker, trade_date, count(*) AS copies
FROM bar_fetches
GROUP BY ticker, trade_date, open, high, low, close, adj_close, volume, fetch_id, fetched_at
HAVING count(*) > 1

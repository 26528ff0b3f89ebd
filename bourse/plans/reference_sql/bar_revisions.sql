WITH versions AS (
  SELECT ticker, trade_date, count(*) AS versions FROM (
    SELECT DISTINCT ticker, trade_date, open, high, low, close, adj_close, volume FROM bar_fetches
  ) GROUP BY ticker, trade_date HAVING count(*) >= 2
),
deliveries AS (
  SELECT ticker, trade_date, count(DISTINCT fetch_id) AS deliveries FROM bar_fetches GROUP BY ticker, trade_date
),
ordered AS (
  SELECT ticker, trade_date, close,
    row_number() OVER (PARTITION BY ticker, trade_date ORDER BY fetched_at, fetch_id) AS first_rn,
    row_number() OVER (PARTITION BY ticker, trade_date ORDER BY fetched_at DESC, fetch_id DESC) AS last_rn
  FROM bar_fetches
)
SELECT v.ticker, v.trade_date, d.deliveries, v.versions,
  (SELECT o.close FROM ordered o WHERE o.ticker = v.ticker AND o.trade_date = v.trade_date AND o.first_rn = 1) AS first_close,
  (SELECT o.close FROM ordered o WHERE o.ticker = v.ticker AND o.trade_date = v.trade_date AND o.last_rn = 1) AS current_close
FROM versions v JOIN deliveries d ON d.ticker = v.ticker AND d.trade_date = v.trade_date

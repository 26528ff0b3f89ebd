WITH landed AS (
  SELECT fetch_id, count(*) AS n, min(ticker) AS bar_ticker FROM bar_fetches GROUP BY fetch_id
)
SELECT f.fetch_id, f.ticker, f.status, f.rows_sent, CAST(coalesce(l.n, 0) AS BIGINT) AS rows_landed
FROM fetch_log f LEFT JOIN landed l ON l.fetch_id = f.fetch_id
WHERE f.status IN ('ok', 'empty') AND (f.rows_sent IS NULL OR f.rows_sent <> coalesce(l.n, 0))
UNION ALL
SELECT l.fetch_id, l.bar_ticker, NULL, NULL, CAST(l.n AS BIGINT)
FROM landed l WHERE l.fetch_id NOT IN (SELECT fetch_id FROM fetch_log)

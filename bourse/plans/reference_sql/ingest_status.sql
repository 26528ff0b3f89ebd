WITH listed AS (
  SELECT DISTINCT upper(regexp_replace(ticker, '^\s+|\s+$', '', 'g')) AS ticker FROM universe
),
attempts AS (
  SELECT ticker, count(*) AS attempts, count(*) FILTER (WHERE status = 'error') AS failed
  FROM fetch_log GROUP BY ticker
),
last_error AS (
  SELECT ticker, error AS last_error FROM (
    SELECT ticker, error, row_number() OVER (PARTITION BY ticker ORDER BY started_at DESC, fetch_id DESC) AS rn
    FROM fetch_log WHERE status = 'error'
  ) WHERE rn = 1
),
landed AS (SELECT ticker, count(*) AS landed_rows FROM bar_fetches GROUP BY ticker)
SELECT l.ticker,
  CAST(coalesce(a.attempts, 0) AS BIGINT) AS attempts,
  CAST(coalesce(a.failed, 0) AS BIGINT) AS failed,
  CAST(coalesce(d.landed_rows, 0) AS BIGINT) AS landed_rows,
  CASE WHEN coalesce(d.landed_rows, 0) > 0 THEN 'ok'
       WHEN coalesce(a.failed, 0) > 0 THEN 'failed'
       WHEN coalesce(a.attempts, 0) > 0 THEN 'empty'
       ELSE 'never' END AS status,
  e.last_error
FROM listed l
LEFT JOIN attempts a ON a.ticker = l.ticker
LEFT JOIN landed d ON d.ticker = l.ticker
LEFT JOIN last_error e ON e.ticker = l.ticker

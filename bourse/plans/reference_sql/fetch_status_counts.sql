SELECT ticker, count(*) AS attempts,
  count(*) FILTER (WHERE status = 'ok') AS ok,
  count(*) FILTER (WHERE status = 'empty') AS empty,
  count(*) FILTER (WHERE status = 'error') AS error,
  count(*) FILTER (WHERE status = 'running') AS running,
  max(started_at) AS last_started_at
FROM fetch_log GROUP BY ticker

-- Series of failed fetches of a ticker without an answer between them.
WITH attempts AS (
  SELECT *, count(*) FILTER (status <> 'error') OVER (PARTITION BY ticker ORDER BY started_at, fetch_id) AS answers
  FROM fetch_log WHERE status IN ('error', 'ok', 'empty')
),
outages AS (
  SELECT ticker, answers, arg_min(fetch_id, (started_at, fetch_id)) AS first_fetch_id, min(started_at) AS first_failed_at,
         max(started_at) AS last_failed_at, count(*) AS failures
  FROM attempts WHERE status = 'error' GROUP BY ticker, answers
)
SELECT first_fetch_id, o.ticker, first_failed_at, last_failed_at, failures, a.started_at AS recovered_at
FROM outages o LEFT JOIN attempts a ON a.ticker = o.ticker AND a.answers = o.answers + 1 AND a.status <> 'error'

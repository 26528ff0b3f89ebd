WITH listed AS (
  SELECT DISTINCT upper(regexp_replace(ticker, '^\s+|\s+$', '', 'g')) AS ticker FROM universe
),
done AS (
  SELECT ticker, max(requested_end) FILTER (WHERE status IN ('ok', 'empty')) AS done_to
  FROM fetch_log GROUP BY ticker
),
latest AS (
  SELECT ticker, status FROM (
    SELECT ticker, status, row_number() OVER (PARTITION BY ticker ORDER BY started_at DESC, fetch_id DESC) AS rn
    FROM fetch_log
  ) WHERE rn = 1
),
resume AS (
  SELECT l.ticker, greatest(coalesce(d.done_to, DATE '2000-01-01'), DATE '2000-01-01') AS resume_from,
         DATE '2024-12-15' AS resume_end, t.status AS last_status
  FROM listed l LEFT JOIN done d ON d.ticker = l.ticker LEFT JOIN latest t ON t.ticker = l.ticker
)
SELECT * FROM resume WHERE resume_from < resume_end

WITH firsts AS (
  SELECT ticker, trade_date, min(fetched_at) AS first_fetched_at FROM bar_fetches GROUP BY ticker, trade_date
),
late AS (
  SELECT f.ticker, f.trade_date, min(l.started_at) AS first_missed_at, f.first_fetched_at
  FROM firsts f JOIN fetch_log l
    ON l.ticker = f.ticker AND l.status = 'ok'
   AND l.requested_start <= f.trade_date AND f.trade_date < l.requested_end
   AND l.started_at < f.first_fetched_at
  GROUP BY f.ticker, f.trade_date, f.first_fetched_at
)
SELECT ticker, trade_date, first_missed_at, first_fetched_at,
  CAST(date_diff('day', trade_date, CAST(first_fetched_at AT TIME ZONE 'UTC' AS DATE)) AS INTEGER) AS lag_days
FROM late

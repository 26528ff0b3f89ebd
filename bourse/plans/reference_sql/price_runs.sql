, steps AS (
  SELECT company, trade_date, close, row_number() OVER d AS place, sign(close - lag(close) OVER d) AS way,
         lag(trade_date) OVER d AS start_date, lag(close) OVER d AS start_close
  FROM panel WHERE close IS NOT NULL WINDOW d AS (PARTITION BY company ORDER BY trade_date)
),
-- Within a run, the place among all rows and the place among rows of the same way grow together.
runs AS (
  SELECT company, way, count(*) AS steps, min(start_date) AS start_date, arg_min(start_close, trade_date) AS start_close,
         max(trade_date) AS end_date, arg_max(close, trade_date) AS end_close
  FROM (SELECT *, place - row_number() OVER (PARTITION BY company, way ORDER BY trade_date) AS island FROM steps WHERE way <> 0)
  GROUP BY company, way, island
),
placed AS (
  SELECT *, row_number() OVER (PARTITION BY company, way ORDER BY steps DESC, start_date) AS best FROM runs
)
SELECT company, CASE WHEN way > 0 THEN 'rising' ELSE 'falling' END AS direction, steps, start_date, start_close, end_date, end_close
FROM placed WHERE best = 1

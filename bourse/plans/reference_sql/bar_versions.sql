-- Versions of every bar: runs of equal values over time, each valid until the next begins.
WITH newest AS (
  SELECT * FROM bar_fetches
  QUALIFY row_number() OVER (PARTITION BY ticker, trade_date, fetched_at ORDER BY fetch_id DESC) = 1
),
signed AS (
  SELECT *, concat_ws('|', coalesce(CAST(open AS VARCHAR), '-'), coalesce(CAST(high AS VARCHAR), '-'),
                      coalesce(CAST(low AS VARCHAR), '-'), coalesce(CAST(close AS VARCHAR), '-'),
                      coalesce(CAST(adj_close AS VARCHAR), '-'), coalesce(CAST(volume AS VARCHAR), '-')) AS bar_values
  FROM newest
),
changed AS (
  SELECT * FROM signed
  QUALIFY bar_values IS DISTINCT FROM lag(bar_values) OVER (PARTITION BY ticker, trade_date ORDER BY fetched_at)
)
SELECT ticker, trade_date, fetched_at AS valid_from,
       lead(fetched_at) OVER (PARTITION BY ticker, trade_date ORDER BY fetched_at) AS valid_to,
       open, high, low, close, adj_close, volume
FROM changed

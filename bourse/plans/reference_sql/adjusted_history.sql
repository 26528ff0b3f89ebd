-- Closes of listed tickers on the basis of their last trade date. The running product is taken as a sum of logarithms.
WITH listed AS (
  SELECT DISTINCT upper(regexp_replace(ticker, '^\s+|\s+$', '', 'g')) AS ticker FROM universe
),
usable AS (
  SELECT DISTINCT ticker, trade_date, fetch_id, fetched_at, close, adj_close FROM bar_fetches
  WHERE ticker IN (SELECT ticker FROM listed) AND close > 0 AND adj_close > 0 AND isfinite(close) AND isfinite(adj_close)
),
days AS (
  SELECT *, lag(trade_date) OVER d AS day_before, lag(close) OVER d AS close_before
  FROM (SELECT ticker, trade_date, arg_max(close, (fetched_at, fetch_id)) AS close FROM usable GROUP BY ALL)
  WINDOW d AS (PARTITION BY ticker ORDER BY trade_date)
),
both_days AS (
  SELECT d.ticker, d.trade_date, arg_max(b.adj_close / u.adj_close, (u.fetched_at, u.fetch_id)) AS ratio
  FROM days d JOIN usable u ON u.ticker = d.ticker AND u.trade_date = d.trade_date
  JOIN usable b ON b.ticker = d.ticker AND b.trade_date = d.day_before AND b.fetch_id = u.fetch_id
  GROUP BY ALL
),
steps AS (
  SELECT days.*, coalesce(ratio, close_before / close) AS ratio FROM days LEFT JOIN both_days USING (ticker, trade_date)
)
SELECT ticker, trade_date, close,
       last_value(close) OVER (PARTITION BY ticker ORDER BY trade_date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
       * exp(coalesce(sum(ln(ratio)) OVER (PARTITION BY ticker ORDER BY trade_date DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0))
       AS adjusted_close
FROM steps

-- Closes above the highest of the 252 trade dates before them, as far as these had arrived; first deliveries only.
WITH listed AS (
  SELECT DISTINCT upper(regexp_replace(ticker, '^\s+|\s+$', '', 'g')) AS ticker FROM universe
),
firsts AS (
  SELECT ticker, trade_date, min(fetched_at) AS fetched_at, arg_min(close, (fetched_at, fetch_id)) AS close
  FROM bar_fetches WHERE ticker IN (SELECT ticker FROM listed) AND close > 0 AND isfinite(close) GROUP BY ALL
),
earlier AS (
  SELECT f.ticker, f.trade_date, e.close AS close_before,
         row_number() OVER (PARTITION BY f.ticker, f.trade_date ORDER BY e.trade_date DESC) AS place
  FROM firsts f JOIN firsts e ON e.ticker = f.ticker AND e.trade_date < f.trade_date AND e.fetched_at <= f.fetched_at
),
highs AS (
  SELECT ticker, trade_date, max(close_before) AS previous_high FROM earlier WHERE place <= 252
  GROUP BY ALL HAVING count(*) = 252
)
SELECT ticker, trade_date, fetched_at, close, previous_high FROM firsts JOIN highs USING (ticker, trade_date)
WHERE close > previous_high

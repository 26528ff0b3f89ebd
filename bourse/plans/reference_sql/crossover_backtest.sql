, steps AS (
  SELECT company, trade_date, CAST(close AS DOUBLE) AS price,
         lead(CAST(close AS DOUBLE)) OVER days AS later,
         coalesce(sma_50 > sma_200, false) AND lead(close) OVER days IS NOT NULL AS held
  FROM panel WHERE close > 0
  WINDOW days AS (PARTITION BY company ORDER BY trade_date)
),
marked AS (
  SELECT *, held AND NOT coalesce(lag(held) OVER (PARTITION BY company ORDER BY trade_date), false) AS bought FROM steps
)
SELECT company, count(*) FILTER (held) AS held_steps, count(*) FILTER (bought) AS purchases,
       coalesce(exp(sum(ln(later / price)) FILTER (held)), 1.0) AS strategy_value,
       arg_max(price, trade_date) / arg_min(price, trade_date) AS hold_value
FROM marked GROUP BY company

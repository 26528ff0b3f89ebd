, market AS (
  SELECT trade_date, avg(pct_e6 / 1e6) AS market FROM panel WHERE pct_e6 IS NOT NULL GROUP BY trade_date
),
moments AS (
  SELECT company, count(*) AS days, covar_pop(pct_e6 / 1e6, market) AS both_vary,
         stddev_pop(pct_e6 / 1e6) AS own, stddev_pop(market) AS whole
  FROM panel JOIN market USING (trade_date) WHERE pct_e6 IS NOT NULL GROUP BY company
)
SELECT company, days, CASE WHEN whole > 0 THEN both_vary / (whole * whole) END AS beta,
       CASE WHEN own > 0 AND whole > 0 THEN both_vary / (own * whole) END AS correlation
FROM moments

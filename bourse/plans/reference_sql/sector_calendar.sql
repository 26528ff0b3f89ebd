, labelled AS (
  SELECT *, coalesce(nullif(upper(regexp_replace(industry, '^\s+|\s+$', '', 'g')), ''), 'N/A') AS sector,
         CAST(year(trade_date) AS INTEGER) AS y, CAST(month(trade_date) AS INTEGER) AS m
  FROM panel
),
grouped AS (
  SELECT sector, company, y, m, count(*) AS n, sum(volume) AS volume, CAST(sum(pct_e6) AS HUGEINT) AS total, count(pct_e6) AS changed
  FROM labelled
  GROUP BY GROUPING SETS ((), (y), (y, m), (sector), (sector, y), (sector, y, m),
                          (sector, company), (sector, company, y), (sector, company, y, m))
)
SELECT sector AS industry, company, y AS year, m AS month, n AS trading_rows, CAST(volume AS DECIMAL(38,0)) AS volume,
       CASE WHEN changed > 0 THEN CAST(CAST(sign(total) * ((2 * abs(total) + changed) // (2 * changed)) AS DECIMAL(38,0))
            * 0.000001 AS DECIMAL(38,6)) END AS mean_daily_pct_change
FROM grouped

SELECT company, trade_date, industry,
       CAST(CAST(sign(pct_e6) * ((2 * abs(pct_e6) + 10000) // 20000) AS DECIMAL(38,0)) * 0.01
            AS DECIMAL(38,2)) AS daily_pct_change
FROM (
  SELECT *, row_number() OVER (PARTITION BY company ORDER BY pct_e6 DESC NULLS LAST, trade_date) AS rk
  FROM panel
) WHERE rk = 1

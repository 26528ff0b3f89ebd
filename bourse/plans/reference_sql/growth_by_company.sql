, ends AS (
  SELECT company, industry, arg_min_null(o, trade_date) AS s, arg_max_null(c, trade_date) AS f
  FROM units
  /*GROWTH_RANGE*/
  GROUP BY company, industry
),
quotient AS (
  SELECT *, CASE WHEN s <> 0 AND f IS NOT NULL
                 THEN sign(f - s) * sign(s) * ((2 * abs(f - s) * 1000000 + abs(s)) // (2 * abs(s))) END AS q6
  FROM ends
),
growth AS (
  SELECT *, sign(q6) * ((2 * abs(q6) + 100) // 200) AS gp FROM quotient
),
valued AS (
  SELECT *, sign(10000 + gp) * ((2 * abs(10000 + gp) + 100) // 200) AS pv FROM growth
),
total AS (SELECT sum(pv) AS t FROM valued),
shares AS (
  SELECT v.*, CASE WHEN t <> 0 AND pv IS NOT NULL
                   THEN sign(pv) * sign(t) * ((2 * abs(pv) * 1000 + abs(t)) // (2 * abs(t))) END AS tenths
  FROM valued v CROSS JOIN total
),
growth_report AS (
  SELECT company, industry,
    CAST(CAST(s AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) AS starting_price,
    CAST(CAST(f AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) AS final_price,
    CAST(CAST(gp AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) AS pct_growth,
    CAST(CAST(pv AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) AS present_value,
    CAST(CAST(tenths AS DECIMAL(38,0)) * 0.1 AS DECIMAL(38,1)) AS share_pct
  FROM shares
)

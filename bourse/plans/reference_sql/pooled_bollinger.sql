SELECT company, trade_date, close,
  CAST(CAST(CASE WHEN n10 > 0 THEN sign(s10) * ((2 * abs(s10) * 10000 + n10) // (2 * n10)) END AS DECIMAL(38,0))
       * 0.000001 AS DECIMAL(38,6)) AS band_sma,
  CASE WHEN sd10 IS NULL OR n10 = 0 THEN 0.0 ELSE sd10 END AS band_stddev,
  CASE WHEN sd10 IS NULL OR n10 = 0 THEN 0.0
       ELSE (sign(s10) * ((2 * abs(s10) * 10000 + n10) // (2 * n10))) / 1e6 + 1.5 * sd10 END AS upper_band,
  CASE WHEN sd10 IS NULL OR n10 = 0 THEN 0.0
       ELSE (sign(s10) * ((2 * abs(s10) * 10000 + n10) // (2 * n10))) / 1e6 - 1.5 * sd10 END AS lower_band
FROM (
  SELECT company, trade_date, close,
    sum(c) OVER w AS s10, count(c) OVER w AS n10, stddev_samp(c / 100.0) OVER w AS sd10
  FROM (SELECT company, trade_date, close, CAST(close * 100 AS HUGEINT) AS c FROM panel)
  WINDOW w AS (ORDER BY trade_date, company ROWS BETWEEN 9 PRECEDING AND CURRENT ROW)
)

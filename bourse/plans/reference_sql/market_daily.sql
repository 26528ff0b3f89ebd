SELECT trade_date,
  CAST(CAST(CASE WHEN count(vol_e6) > 0 THEN sign(sum(vol_e6)) * ((2 * abs(sum(vol_e6)) * 10000 + count(vol_e6))
       // (2 * count(vol_e6))) END AS DECIMAL(38,0)) * 0.0000000001 AS DECIMAL(38,10)) AS avg_volatility_pct,
  CAST(CAST(CASE WHEN count(pct_e6) > 0 THEN sign(sum(pct_e6)) * ((2 * abs(sum(pct_e6)) * 10000 + count(pct_e6))
       // (2 * count(pct_e6))) END AS DECIMAL(38,0)) * 0.0000000001 AS DECIMAL(38,10)) AS avg_daily_pct_change
FROM panel
/*YEAR*/
GROUP BY trade_date
ORDER BY trade_date

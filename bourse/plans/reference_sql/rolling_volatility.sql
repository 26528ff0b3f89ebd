SELECT company, trade_date, daily_pct_change,
       stddev_samp(pct_e6 / 1e6) OVER (days ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS volatility_20,
       stddev_samp(pct_e6 / 1e6) OVER (days ROWS BETWEEN 59 PRECEDING AND CURRENT ROW) AS volatility_60
FROM panel
WINDOW days AS (PARTITION BY company ORDER BY trade_date)

SELECT company, trade_date, daily_pct_change,
       CAST(row_number() OVER (PARTITION BY company ORDER BY daily_pct_change DESC NULLS LAST, trade_date)
            AS INTEGER) AS day_rank
FROM panel

-- Common table expressions for the bronze and silver panel of listed companies,
-- in DuckDB. Prices are carried as integer cents (HUGEINT) so every rounding is
-- an exact half-up integer division:
--   hu(n, d) = sign(n) * sign(d) * ((2 * |n| + |d|) // (2 * |d|)), NULL when d is 0 or NULL.
-- A query body follows these CTEs.
WITH listed AS (
  SELECT DISTINCT upper(regexp_replace(ticker, '^\s+|\s+$', '', 'g')) AS ticker FROM universe
),
ranked AS (
  SELECT b.*, row_number() OVER (PARTITION BY b.ticker, b.trade_date
                                 ORDER BY b.fetched_at DESC, b.fetch_id DESC) AS rn
  FROM bar_fetches b WHERE b.ticker IN (SELECT ticker FROM listed) /*RANGE*/
),
cur AS (
  SELECT * EXCLUDE (rn) FROM ranked WHERE rn = 1
),
cents AS (
  SELECT replace(c.ticker, '.BO', '') AS company, c.trade_date,
    CAST(round(TRY_CAST(CAST(c.open AS VARCHAR) AS DECIMAL(38,10)), 2) * 100 AS HUGEINT) AS o,
    CAST(round(TRY_CAST(CAST(c.high AS VARCHAR) AS DECIMAL(38,10)), 2) * 100 AS HUGEINT) AS h,
    CAST(round(TRY_CAST(CAST(c.low AS VARCHAR) AS DECIMAL(38,10)), 2) * 100 AS HUGEINT) AS l,
    CAST(round(TRY_CAST(CAST(c.close AS VARCHAR) AS DECIMAL(38,10)), 2) * 100 AS HUGEINT) AS c,
    CAST(round(TRY_CAST(CAST(c.adj_close AS VARCHAR) AS DECIMAL(38,10)), 2) * 100 AS HUGEINT) AS a,
    c.volume AS v,
    coalesce(i.industry, 'N/A') AS industry,
    CAST(coalesce(i.shares_outstanding, 1) AS HUGEINT) AS shares
  FROM cur c LEFT JOIN company_info i ON c.ticker = i.ticker
),
sums AS (
  SELECT *,
    c * shares AS cap_x100,
    max(c) OVER w252 AS hi52, min(c) OVER w252 AS lo52,
    sum(c) OVER w50 AS s50, count(c) OVER w50 AS n50,
    sum(c) OVER w200 AS s200, count(c) OVER w200 AS n200,
    sum(c) OVER w10 AS s10, count(c) OVER w10 AS n10,
    stddev_samp(c / 100.0) OVER w10 AS sd10
  FROM cents
  WINDOW w252 AS (PARTITION BY company ORDER BY trade_date ROWS BETWEEN 251 PRECEDING AND CURRENT ROW),
         w200 AS (PARTITION BY company ORDER BY trade_date ROWS BETWEEN 199 PRECEDING AND CURRENT ROW),
         w50 AS (PARTITION BY company ORDER BY trade_date ROWS BETWEEN 49 PRECEDING AND CURRENT ROW),
         w10 AS (PARTITION BY company ORDER BY trade_date ROWS BETWEEN 9 PRECEDING AND CURRENT ROW)
),
units AS (
  SELECT company, trade_date, o, h, l, c, a, v, industry, hi52, lo52,
    sign(cap_x100) * ((2 * abs(cap_x100) + 100) // 200) AS cap,
    CASE WHEN n50 > 0 THEN sign(s50) * ((2 * abs(s50) + n50) // (2 * n50)) END AS sma50,
    CASE WHEN n200 > 0 THEN sign(s200) * ((2 * abs(s200) + n200) // (2 * n200)) END AS sma200,
    CASE WHEN n10 > 0 THEN sign(s10) * ((2 * abs(s10) * 10000 + n10) // (2 * n10)) END AS band_e6,
    sd10,
    CASE WHEN o <> 0 THEN sign(c - o) * sign(o) * ((2 * abs(c - o) * 1000000 + abs(o)) // (2 * abs(o))) * 100 END AS pct_e6,
    CASE WHEN o <> 0 THEN sign(h - l) * sign(o) * ((2 * abs(h - l) * 1000000 + abs(o)) // (2 * abs(o))) * 100 END AS vol_e6
  FROM sums
),
bronze AS (
  SELECT company, trade_date,
    CAST(CAST(o AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) AS open,
    CAST(CAST(h AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) AS high,
    CAST(CAST(l AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) AS low,
    CAST(CAST(c AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) AS close,
    CAST(CAST(a AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) AS adj_close,
    CAST(v AS DECIMAL(38,0)) AS volume,
    industry,
    CAST(cap AS DECIMAL(38,0)) AS market_cap,
    CAST(CAST(hi52 AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) AS high_52w,
    CAST(CAST(lo52 AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) AS low_52w,
    CAST(CAST(sma50 AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) AS sma_50,
    CAST(CAST(sma200 AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) AS sma_200
  FROM units
),
enriched AS (
  SELECT b.*,
    CAST(CAST(u.c - u.o AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) AS daily_change,
    CAST(CAST(u.pct_e6 AS DECIMAL(38,0)) * 0.000001 AS DECIMAL(38,6)) AS daily_pct_change,
    CAST(CAST(u.band_e6 AS DECIMAL(38,0)) * 0.000001 AS DECIMAL(38,6)) AS band_sma,
    CASE WHEN u.sd10 IS NULL OR u.band_e6 IS NULL THEN 0.0 ELSE u.sd10 END AS band_stddev,
    CASE WHEN u.sd10 IS NULL OR u.band_e6 IS NULL THEN 0.0 ELSE u.band_e6 / 1e6 + 1.5 * u.sd10 END AS upper_band,
    CASE WHEN u.sd10 IS NULL OR u.band_e6 IS NULL THEN 0.0 ELSE u.band_e6 / 1e6 - 1.5 * u.sd10 END AS lower_band,
    CAST(CAST(u.h - u.l AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) AS daily_range,
    CAST(CAST(u.vol_e6 AS DECIMAL(38,0)) * 0.000001 AS DECIMAL(38,6)) AS volatility_pct,
    u.pct_e6, u.vol_e6
  FROM bronze b JOIN units u ON b.company = u.company AND b.trade_date = u.trade_date
),
panel AS (
  SELECT * REPLACE (CASE WHEN adj_close < 0 THEN CAST(0 AS DECIMAL(38,2)) ELSE adj_close END AS adj_close)
  FROM enriched
)

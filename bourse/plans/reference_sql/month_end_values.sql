-- Newest price known at each month's end, per listed ticker.
WITH listed AS (
  SELECT DISTINCT upper(regexp_replace(ticker, '^\s+|\s+$', '', 'g')) AS ticker FROM universe
),
usable AS (
  SELECT ticker, trade_date, CAST(fetched_at AT TIME ZONE 'UTC' AS DATE) AS fetched_on, fetched_at, fetch_id, close
  FROM bar_fetches WHERE ticker IN (SELECT ticker FROM listed) AND close > 0 AND isfinite(close)
),
months AS (
  SELECT CAST(last_day(m) AS DATE) AS month_end FROM (
    SELECT unnest(generate_series(
      (SELECT date_trunc('month', min(trade_date)) FROM bar_fetches),
      (SELECT date_trunc('month', CAST(max(fetched_at) AT TIME ZONE 'UTC' AS DATE)) FROM bar_fetches), INTERVAL 1 MONTH)) AS m)
),
known AS (
  SELECT u.ticker, m.month_end, u.trade_date, u.close,
         row_number() OVER (PARTITION BY u.ticker, m.month_end ORDER BY u.trade_date DESC, u.fetched_at DESC, u.fetch_id DESC) AS place
  FROM months m JOIN (SELECT ticker, trade_date, fetched_on, fetched_at, fetch_id, close FROM usable) u
    ON u.trade_date <= m.month_end AND u.fetched_on <= m.month_end
)
SELECT k.ticker, month_end, trade_date AS price_date,
       CAST(round(CAST(CAST(close AS VARCHAR) AS DECIMAL(38,10)), 2) AS DECIMAL(38,2)) AS close,
       CAST(round(round(CAST(CAST(close AS VARCHAR) AS DECIMAL(30,8)), 2) * coalesce(shares_outstanding, 1), 0) AS DECIMAL(38,0)) AS market_cap
FROM known k LEFT JOIN company_info i ON i.ticker = k.ticker WHERE place = 1

WITH cur AS (SELECT DISTINCT ticker, trade_date FROM bar_fetches),
market AS (SELECT DISTINCT trade_date FROM cur WHERE dayofweek(trade_date) NOT IN (0, 6)),
spans AS (SELECT ticker, min(trade_date) AS first_day, max(trade_date) AS last_day FROM cur GROUP BY ticker)
SELECT s.ticker, m.trade_date
FROM spans s JOIN market m ON m.trade_date > s.first_day AND m.trade_date < s.last_day
WHERE NOT EXISTS (SELECT 1 FROM cur c WHERE c.ticker = s.ticker AND c.trade_date = m.trade_date)

, spans AS (SELECT unnest([7, 30, 365]) AS n),
earlier AS (
  SELECT p.company, p.trade_date, p.close, n, e.close AS before
  FROM (SELECT company, trade_date, close, n, trade_date - CAST(n AS INTEGER) AS until FROM panel CROSS JOIN spans) p
  ASOF LEFT JOIN (SELECT company, trade_date, close FROM panel WHERE close IS NOT NULL) e
    ON e.company = p.company AND e.trade_date <= p.until
),
cents_before AS (
  SELECT *, CAST(close * 100 AS HUGEINT) AS c, CAST(before * 100 AS HUGEINT) AS b FROM earlier
),
returns AS (
  SELECT company, trade_date, close, n,
         CASE WHEN b <> 0 THEN CAST(CAST(sign(c - b) * sign(b) * ((2 * abs(c - b) * 1000000 + abs(b)) // (2 * abs(b))) * 100
              AS DECIMAL(38,0)) * 0.000001 AS DECIMAL(38,6)) END AS r
  FROM cents_before
)
SELECT company, trade_date, close, any_value(r) FILTER (n = 7) AS return_7, any_value(r) FILTER (n = 30) AS return_30,
       any_value(r) FILTER (n = 365) AS return_365
FROM returns GROUP BY ALL

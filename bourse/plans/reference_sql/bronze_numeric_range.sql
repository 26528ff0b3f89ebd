SELECT column_name, CAST(min_value AS DECIMAL(38,2)) AS min_value, CAST(max_value AS DECIMAL(38,2)) AS max_value
FROM (
  SELECT 'open' AS column_name, CAST(min(open) AS DECIMAL(38,2)) AS min_value, CAST(max(open) AS DECIMAL(38,2)) AS max_value FROM bronze
  UNION ALL SELECT 'high', CAST(min(high) AS DECIMAL(38,2)), CAST(max(high) AS DECIMAL(38,2)) FROM bronze
  UNION ALL SELECT 'low', CAST(min(low) AS DECIMAL(38,2)), CAST(max(low) AS DECIMAL(38,2)) FROM bronze
  UNION ALL SELECT 'close', CAST(min(close) AS DECIMAL(38,2)), CAST(max(close) AS DECIMAL(38,2)) FROM bronze
  UNION ALL SELECT 'adj_close', CAST(min(adj_close) AS DECIMAL(38,2)), CAST(max(adj_close) AS DECIMAL(38,2)) FROM bronze
  UNION ALL SELECT 'volume', CAST(min(volume) AS DECIMAL(38,2)), CAST(max(volume) AS DECIMAL(38,2)) FROM bronze
  UNION ALL SELECT 'market_cap', CAST(min(market_cap) AS DECIMAL(38,2)), CAST(max(market_cap) AS DECIMAL(38,2)) FROM bronze
  UNION ALL SELECT 'high_52w', CAST(min(high_52w) AS DECIMAL(38,2)), CAST(max(high_52w) AS DECIMAL(38,2)) FROM bronze
  UNION ALL SELECT 'low_52w', CAST(min(low_52w) AS DECIMAL(38,2)), CAST(max(low_52w) AS DECIMAL(38,2)) FROM bronze
  UNION ALL SELECT 'sma_50', CAST(min(sma_50) AS DECIMAL(38,2)), CAST(max(sma_50) AS DECIMAL(38,2)) FROM bronze
  UNION ALL SELECT 'sma_200', CAST(min(sma_200) AS DECIMAL(38,2)), CAST(max(sma_200) AS DECIMAL(38,2)) FROM bronze
)

, prices AS (
  SELECT company, trade_date, close, row_number() OVER d AS place,
         100 * (CAST(close AS DOUBLE) / lag(CAST(close AS DOUBLE)) OVER d - 1) AS move
  FROM panel WHERE close > 0 WINDOW d AS (PARTITION BY company ORDER BY trade_date)
),
usual AS (
  SELECT *, list(move) OVER (PARTITION BY company ORDER BY trade_date ROWS BETWEEN 50 PRECEDING AND 1 PRECEDING) AS earlier FROM prices
),
middle AS (
  SELECT *, list_aggregate(earlier, 'median') AS median_move FROM usual WHERE place > 51
),
spread AS (
  SELECT *, list_aggregate(list_transform(earlier, lambda m: abs(m - median_move)), 'median') AS mad FROM middle
)
SELECT company, trade_date, close, move, median_move, mad FROM spread WHERE abs(move - median_move) > 5 * mad

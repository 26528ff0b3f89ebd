SELECT DISTINCT upper(regexp_replace(ticker, '^\s+|\s+$', '', 'g')) AS ticker FROM universe
EXCEPT
SELECT ticker FROM bar_fetches

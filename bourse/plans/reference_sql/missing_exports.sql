SELECT company FROM (
  SELECT DISTINCT replace(upper(regexp_replace(ticker, '^\s+|\s+$', '', 'g')), '.BO', '') AS company
  FROM universe
) WHERE company || '_data.csv' NOT IN (SELECT file_name FROM export_lines)

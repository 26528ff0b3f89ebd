SELECT (SELECT count(*) FROM bronze WHERE adj_close < 0) AS "before",
       (SELECT count(*) FROM panel WHERE adj_close < 0) AS "after"

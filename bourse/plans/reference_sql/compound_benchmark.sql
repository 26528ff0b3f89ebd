SELECT count(*) AS holdings,
       CAST(round(CAST(count(*) * pow(1.1, 24) AS DECIMAL(38,12)), 2) AS DECIMAL(38,2)) AS benchmark_value
FROM growth_report

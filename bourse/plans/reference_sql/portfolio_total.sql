SELECT CAST(sum(present_value) AS DECIMAL(38,2)) AS total_present_value,
       count(present_value) AS holdings
FROM growth_report

SELECT * FROM growth_report

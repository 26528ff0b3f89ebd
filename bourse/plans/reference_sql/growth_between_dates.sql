SELECT company, industry, starting_price, final_price, pct_growth, present_value FROM growth_report

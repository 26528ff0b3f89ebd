SELECT company, trade_date, open, high, low, close, adj_close, volume, industry, market_cap, high_52w, low_52w, sma_50, sma_200, daily_change, daily_pct_change, band_sma, band_stddev, upper_band, lower_band, daily_range, volatility_pct FROM panel

SELECT company, trade_date, close, band_sma, upper_band, lower_band FROM panel

SELECT day, symbol, high, low, trades FROM extremes_daily

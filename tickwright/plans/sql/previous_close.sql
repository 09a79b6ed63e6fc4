SELECT day, symbol, previous_close FROM closes

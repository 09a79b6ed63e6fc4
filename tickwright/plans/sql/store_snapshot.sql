SELECT day, symbol, high, low, previous_close FROM snapshot

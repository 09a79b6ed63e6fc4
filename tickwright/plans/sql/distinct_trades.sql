SELECT DISTINCT symbol, price, volume, trade_type, ts FROM flat

SELECT msg_id, pos, symbol, price, volume, trade_type, ts FROM flat

SELECT msg_id, first_symbol, max_price, trades, first_ts FROM summary

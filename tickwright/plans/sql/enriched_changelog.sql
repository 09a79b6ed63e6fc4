SELECT msg_id, pos, symbol, price, volume, high, low, previous_close, price_change,
       change_percentage, trade_type, ts
FROM changelog_enriched

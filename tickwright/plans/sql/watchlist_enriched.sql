SELECT symbol, price, volume, high, low, previous_close, price_change, change_percentage, trade_type, ts
FROM enriched WHERE symbol IN (SELECT symbol FROM listings WHERE watched)

SELECT symbol, price, volume, high, low, previous_close, price_change, change_percentage, trade_type, ts
FROM (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY msg_id DESC, pos DESC) AS rk FROM enriched)
WHERE rk = 1

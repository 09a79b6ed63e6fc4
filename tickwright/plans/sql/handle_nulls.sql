SELECT symbol, price, volume, coalesce(trade_type, 'UNKNOWN') AS trade_type, ts FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol, price, volume
                                 ORDER BY ts DESC NULLS LAST, msg_id, pos) AS rn
    FROM flat
) WHERE rn = 1 AND symbol IS NOT NULL AND price IS NOT NULL AND volume IS NOT NULL

SELECT symbol, price, volume, trade_type, ts, msg_id, pos FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol, price, volume
                                 ORDER BY ts DESC NULLS LAST, msg_id, pos) AS rn
    FROM flat
) WHERE rn = 1

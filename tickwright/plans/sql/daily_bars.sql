, distinct_trades AS (
    SELECT symbol, price, volume, ts, min(struct_pack(m := msg_id, p := pos)) AS first_arrival
    FROM flat_days
    WHERE symbol IS NOT NULL AND price IS NOT NULL AND volume IS NOT NULL AND ts IS NOT NULL
    GROUP BY ALL
)
SELECT DATE '1970-01-01' + CAST(floor(ts / 86400000.0) AS INTEGER) AS day, symbol,
       arg_min(price, struct_pack(t := ts, m := first_arrival.m, p := first_arrival.p)) AS open,
       max(price) AS high, min(price) AS low,
       arg_max(price, struct_pack(t := ts, m := -first_arrival.m, p := -first_arrival.p)) AS close,
       sum(volume) AS volume,
       CASE WHEN sum(volume) <> 0 THEN sum(price * volume) / sum(volume) END AS vwap, count(*) AS trades
FROM distinct_trades GROUP BY ALL

, flat32 AS (
    SELECT msg_id, pos, symbol, CAST(price AS FLOAT) AS price, CAST(volume AS FLOAT) AS volume,
           trade_type, CAST(ts AS FLOAT) AS ts,
           DATE '1970-01-01' + CAST(floor(CAST(CAST(ts AS FLOAT) AS DOUBLE) / 86400000.0) AS INTEGER) AS day
    FROM flat
),
winners32 AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY symbol, price, volume
                                     ORDER BY ts DESC NULLS LAST, msg_id, pos) AS rn
        FROM flat32
    ) WHERE rn = 1 AND symbol IS NOT NULL AND price IS NOT NULL AND volume IS NOT NULL
),
events32 AS (
    SELECT symbol, day, msg_id, max(price) AS hi, min(price) AS lo
    FROM flat32 WHERE symbol IS NOT NULL AND day IS NOT NULL AND price IS NOT NULL
    GROUP BY ALL
),
running32 AS (
    SELECT symbol, day, msg_id, max(hi) OVER w AS high, min(lo) OVER w AS low
    FROM events32
    WINDOW w AS (PARTITION BY symbol, day ORDER BY msg_id
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
joined32 AS (
    SELECT w.symbol, w.price, w.volume,
           coalesce(r.high, CAST(0 AS FLOAT)) AS high, coalesce(r.low, CAST(0 AS FLOAT)) AS low,
           coalesce(CAST(c.previous_close AS FLOAT), CAST(0 AS FLOAT)) AS previous_close,
           coalesce(w.trade_type, 'UNKNOWN') AS trade_type, w.ts
    FROM winners32 w
    LEFT JOIN running32 r ON r.symbol = w.symbol AND r.day = w.day AND r.msg_id = w.msg_id
    LEFT JOIN closes c ON c.symbol = w.symbol AND c.day = w.day
)
SELECT symbol, price, volume, high, low, previous_close,
       CAST(price - previous_close AS FLOAT) AS price_change,
       CASE WHEN previous_close <> 0
            THEN CAST(CAST(CAST(price - previous_close AS FLOAT) AS DOUBLE) / CAST(previous_close AS DOUBLE) AS FLOAT)
                 * CAST(100 AS FLOAT) END AS change_percentage,
       trade_type, ts
FROM joined32

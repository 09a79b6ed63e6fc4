, distinct_trades AS (
    SELECT DISTINCT symbol, price, volume, ts FROM flat
    WHERE symbol IS NOT NULL AND price IS NOT NULL AND volume IS NOT NULL AND ts IS NOT NULL
),
levels AS (
    SELECT DATE '1970-01-01' + CAST(floor(ts / 86400000.0) AS INTEGER) AS day, symbol, price,
           sum(volume) AS volume, count(*) AS trades
    FROM distinct_trades GROUP BY ALL
)
SELECT day, symbol, price, volume, trades,
       CASE WHEN sum(volume) OVER (PARTITION BY day, symbol) <> 0
            THEN volume / sum(volume) OVER (PARTITION BY day, symbol) END AS share
FROM levels

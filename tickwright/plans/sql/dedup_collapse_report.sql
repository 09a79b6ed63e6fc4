, flat_n AS (SELECT symbol, count(*) AS flat_trades FROM flat GROUP BY symbol),
kept_n AS (
    SELECT symbol, count(*) AS kept FROM (
        SELECT *, row_number() OVER (PARTITION BY symbol, price, volume
                                     ORDER BY ts DESC NULLS LAST, msg_id, pos) AS rn
        FROM flat) WHERE rn = 1 GROUP BY symbol
)
SELECT f.symbol, f.flat_trades, coalesce(k.kept, 0) AS kept, f.flat_trades - coalesce(k.kept, 0) AS folded
FROM flat_n f LEFT JOIN kept_n k ON f.symbol IS NOT DISTINCT FROM k.symbol

, latest AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY msg_id DESC, pos DESC) AS rk
                   FROM enriched) WHERE rk = 1
)
SELECT 'symbol_price' AS metric, symbol, price AS value FROM latest
UNION ALL
SELECT 'symbol_volume' AS metric, symbol, volume AS value FROM latest

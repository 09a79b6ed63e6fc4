, looked AS (
    SELECT w.symbol, w.price, w.volume, coalesce(s.high, 0.0) AS high, coalesce(s.low, 0.0) AS low,
           coalesce(s.previous_close, 0.0) AS previous_close,
           coalesce(w.trade_type, 'UNKNOWN') AS trade_type, w.ts
    FROM winners w LEFT JOIN snapshot s ON s.day = w.day AND s.symbol = w.symbol
)
SELECT symbol, price, volume, high, low, previous_close, price - previous_close AS price_change,
       CASE WHEN previous_close <> 0 THEN (price - previous_close) / previous_close * 100 END
           AS change_percentage,
       trade_type, ts
FROM looked

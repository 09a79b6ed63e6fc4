, keys AS (
    SELECT day, symbol FROM snapshot UNION SELECT day, symbol FROM extremes_daily
    UNION SELECT day, symbol FROM closes
)
SELECT k.day, k.symbol,
       greatest(s.high, e.high) AS high, least(s.low, e.low) AS low,
       coalesce(c.previous_close, s.previous_close) AS previous_close
FROM keys k
LEFT JOIN snapshot s ON s.day = k.day AND s.symbol = k.symbol
LEFT JOIN extremes_daily e ON e.day = k.day AND e.symbol = k.symbol
LEFT JOIN closes c ON c.day = k.day AND c.symbol = k.symbol

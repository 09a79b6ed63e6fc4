SELECT msg_id, pos, symbol, price, volume, trade_type, ts FROM (
    SELECT *,
           count(*) OVER w AS earlier,
           max(ts) OVER w AS best_ts
    FROM flat
    WINDOW w AS (PARTITION BY symbol, price, volume ORDER BY msg_id, pos
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
) WHERE earlier = 0 OR (ts IS NOT NULL AND (best_ts IS NULL OR ts > best_ts))

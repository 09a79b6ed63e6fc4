SELECT msg_id, pos, symbol, ts, lead_ts, lead_ts - ts AS behind_ms FROM (
    SELECT *, max(ts) OVER (PARTITION BY symbol ORDER BY msg_id, pos
                            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS lead_ts
    FROM flat WHERE symbol IS NOT NULL AND ts IS NOT NULL
) WHERE ts < lead_ts

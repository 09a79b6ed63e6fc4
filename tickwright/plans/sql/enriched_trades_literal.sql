SELECT w.symbol, w.price, w.volume, coalesce(r.high, 0.0) AS high, coalesce(r.low, 0.0) AS low,
       coalesce(w.previous_close, 0.0) AS previous_close,
       w.price - coalesce(w.previous_close, 0.0) AS price_change,
       CASE WHEN coalesce(w.previous_close, 0.0) <> 0
            THEN (w.price - w.previous_close) / w.previous_close * 100 END AS change_percentage,
       w.trade_type, w.ts
FROM enriched_base w
ASOF LEFT JOIN credit_running r ON w.symbol = r.symbol AND w.day = r.day AND w.msg_id >= r.msg_id

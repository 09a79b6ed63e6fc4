SELECT f.msg_id, f.pos, f.symbol, f.day, r.high, r.low
FROM flat_days f
ASOF LEFT JOIN running r ON f.symbol = r.symbol AND f.day = r.day AND f.msg_id >= r.msg_id

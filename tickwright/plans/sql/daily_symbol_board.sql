SELECT DATE '1970-01-01' + CAST(floor(ts / 86400000.0) AS INTEGER) AS day, symbol,
       arg_max(price, (msg_id, pos)) AS price, arg_max(high, (msg_id, pos)) AS high,
       arg_max(low, (msg_id, pos)) AS low, arg_max(previous_close, (msg_id, pos)) AS previous_close,
       arg_max(price_change, (msg_id, pos)) AS price_change,
       arg_max_null(change_percentage, (msg_id, pos)) AS change_percentage,
       count(*) AS trades
FROM enriched WHERE ts IS NOT NULL
GROUP BY ALL

SELECT symbol, count(*) AS trades, min(msg_id) AS first_msg_id
FROM flat
WHERE symbol IS NOT NULL AND symbol NOT IN (SELECT symbol FROM listings)
GROUP BY symbol

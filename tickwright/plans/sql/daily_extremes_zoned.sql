SELECT CAST(epoch_ms(ts)::TIMESTAMPTZ AT TIME ZONE 'America/New_York' AS DATE) AS day, symbol,
       max(price) AS high, min(price) AS low, count(*) AS trades
FROM flat_days
WHERE symbol IS NOT NULL AND price IS NOT NULL AND ts IS NOT NULL
GROUP BY ALL

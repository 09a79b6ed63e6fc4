, stored AS (
    SELECT day, symbol, unnest(['high', 'low', 'pc']) AS field, unnest([high, low, previous_close]) AS number
    FROM snapshot
),
computed AS (
    SELECT day, symbol, 'high' AS field, high AS number FROM extremes_daily
    UNION ALL SELECT day, symbol, 'low', low FROM extremes_daily
    UNION ALL SELECT day, symbol, 'pc', previous_close FROM closes
)
SELECT day, symbol, field, s.number AS stored, c.number AS computed
FROM stored s FULL JOIN computed c USING (day, symbol, field)
WHERE s.number IS DISTINCT FROM c.number

, run_day AS (SELECT max(day) AS d FROM quote_responses),
keys AS (
    SELECT day, symbol FROM snapshot WHERE day = (SELECT d FROM run_day)
    UNION SELECT day, symbol FROM closes WHERE day = (SELECT d FROM run_day)
)
SELECT k.day, k.symbol, s.high, s.low, coalesce(c.previous_close, s.previous_close) AS previous_close
FROM keys k
LEFT JOIN snapshot s ON s.day = k.day AND s.symbol = k.symbol
LEFT JOIN closes c ON c.day = k.day AND c.symbol = k.symbol

SELECT day, symbol, max(credit) AS high, min(credit) AS low, count(*) AS frames
FROM credits GROUP BY ALL

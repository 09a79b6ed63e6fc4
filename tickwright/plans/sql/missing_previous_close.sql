SELECT day, symbol, count(*) AS trades, symbol IN (SELECT symbol FROM listings) AS listed
FROM enriched_base WHERE previous_close IS NULL
GROUP BY ALL

SELECT epoch_ms(ts) AS __time, price AS "ORVN" FROM changelog_enriched
WHERE ts IS NOT NULL AND symbol = 'ORVN'

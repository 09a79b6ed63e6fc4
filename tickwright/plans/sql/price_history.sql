SELECT epoch_ms(ts) AS __time, day, symbol, price FROM changelog_enriched WHERE ts IS NOT NULL

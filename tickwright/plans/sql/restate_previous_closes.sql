, published AS (
    SELECT l.msg_id, l.pos,
           coalesce(arg_max(q.pc, (q.requested_at, q.quote_id)), 0.0) AS published_close
    FROM changelog_enriched l
    JOIN frames f USING (msg_id)
    LEFT JOIN quotes_checked q ON q.reason IS NULL AND q.day = l.day AND q.symbol = l.symbol
         AND q.requested_at <= f.received_at
    WHERE l.ts IS NOT NULL
    GROUP BY l.msg_id, l.pos
)
SELECT msg_id, pos, symbol, ts, published_close, previous_close, price_change, change_percentage
FROM changelog_enriched JOIN published USING (msg_id, pos)
WHERE published_close <> previous_close

, board AS (
    SELECT day, symbol, arg_max(price, (msg_id, pos)) AS price,
           arg_max(previous_close, (msg_id, pos)) AS previous_close,
           arg_max_null(change_percentage, (msg_id, pos)) AS change
    FROM (SELECT *, DATE '1970-01-01' + CAST(floor(ts / 86400000.0) AS INTEGER) AS day
          FROM enriched WHERE ts IS NOT NULL)
    GROUP BY day, symbol
)
SELECT day, side, CAST(rank AS INTEGER) AS rank, symbol, price, previous_close, change AS change_percentage
FROM (SELECT *, 'up' AS side, row_number() OVER (PARTITION BY day ORDER BY change DESC, symbol) AS rank
      FROM board WHERE change > 0
      UNION ALL
      SELECT *, 'down', row_number() OVER (PARTITION BY day ORDER BY change, symbol)
      FROM board WHERE change < 0)
WHERE rank <= 10

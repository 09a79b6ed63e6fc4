, ordered AS (
    SELECT *, count(*) FILTER (WHERE reason IS NOT NULL) OVER (
                  PARTITION BY day ORDER BY requested_at, quote_id
                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS bad_so_far
    FROM quotes_checked
)
SELECT day, symbol, previous_close FROM (
    SELECT day, symbol, pc AS previous_close,
           row_number() OVER (PARTITION BY day, symbol ORDER BY requested_at DESC, quote_id DESC) AS rn
    FROM ordered WHERE reason IS NULL AND bad_so_far = 0
) WHERE rn = 1

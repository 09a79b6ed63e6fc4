, rejected AS (
    SELECT r.quote_id, r.day, r.status, r.requested_at, count(n.quote_id) AS retries,
           min(n.requested_at) FILTER (WHERE n.reason IS NULL AND n.quote_id IS NOT NULL) AS good_at
    FROM quotes_checked r
    LEFT JOIN quotes_checked n ON n.day = r.day AND n.symbol = r.symbol
         AND (n.requested_at, n.quote_id) > (r.requested_at, r.quote_id)
    WHERE r.status = 429 OR r.status BETWEEN 500 AND 599
    GROUP BY ALL
)
SELECT day, status, count(*) AS rejected, count(*) FILTER (WHERE retries > 0) AS retried,
       count(good_at) AS recovered,
       avg((epoch_us(good_at) - epoch_us(requested_at)) / 1e6) AS avg_wait_seconds,
       max((epoch_us(good_at) - epoch_us(requested_at)) / 1e6) AS max_wait_seconds
FROM rejected GROUP BY day, status

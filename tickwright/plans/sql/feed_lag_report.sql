, per_frame AS (
    SELECT f.msg_id, max(f.ts) AS newest, any_value(fr.received_at) AS received_at
    FROM flat f JOIN frames fr USING (msg_id)
    WHERE f.ts IS NOT NULL GROUP BY f.msg_id
),
lags AS (
    SELECT CAST(received_at AT TIME ZONE 'UTC' AS DATE) AS day,
           epoch_us(received_at) // 1000 - newest AS lag
    FROM per_frame
)
SELECT day, count(*) AS frames,
       count(*) FILTER (WHERE lag > 60000) AS late_minute,
       count(*) FILTER (WHERE lag > 3600000) AS late_hour,
       count(*) FILTER (WHERE lag > 86400000) AS late_day,
       max(lag) AS max_lag_ms
FROM lags GROUP BY day

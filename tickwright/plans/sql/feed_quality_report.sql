SELECT CAST(received_at AT TIME ZONE 'UTC' AS DATE) AS day,
       coalesce(reason, 'admitted') AS outcome,
       count(*) AS messages,
       CAST(sum(CASE WHEN reason IS DISTINCT FROM 'malformed' AND json_type(value, '$.data') = 'ARRAY'
                     THEN json_array_length(value, '$.data') ELSE 0 END) AS BIGINT) AS trades
FROM admission GROUP BY ALL

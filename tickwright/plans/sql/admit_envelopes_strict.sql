, admitted_text AS (
    SELECT a.*, CASE WHEN a.reason IS NULL THEN a.value ELSE '{}' END AS v FROM admission a
),
strict AS (
    SELECT t.*,
           CASE WHEN t.reason IS NOT NULL THEN t.reason
                WHEN json_type(t.v, '$.data') IS DISTINCT FROM 'ARRAY'
                     OR json_array_length(t.v, '$.data') = 0 THEN 'no_data'
                WHEN EXISTS (
                    SELECT 1 FROM (SELECT unnest(range(CAST(json_array_length(t.v, '$.data') AS BIGINT))) AS i) g
                    WHERE json_type(json_extract(t.v, '$.data[' || g.i || ']')) IS DISTINCT FROM 'OBJECT'
                       OR coalesce(json_type(json_extract(t.v, '$.data[' || g.i || ']'), '$.p'), 'NULL')
                          NOT IN ('DOUBLE', 'BIGINT', 'UBIGINT'))
                    THEN 'bad_trade'
           END AS strict_reason
    FROM admitted_text t
)
SELECT msg_id, received_at, value, strict_reason IS NULL AS admitted, strict_reason AS reason FROM strict

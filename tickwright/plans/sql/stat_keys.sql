SELECT write_seq,
       CASE WHEN ok THEN d END AS day,
       CASE WHEN ok THEN regexp_extract(key, '^([0-9]{8})-(.+)-(high|low|pc)$', 2) END AS symbol,
       CASE WHEN ok THEN regexp_extract(key, '^([0-9]{8})-(.+)-(high|low|pc)$', 3) END AS field,
       ok AS valid
FROM (
    SELECT *, coalesce(regexp_full_match(key, '([0-9]{8})-(.+)-(high|low|pc)') AND d IS NOT NULL, false) AS ok
    FROM (SELECT *, TRY_CAST(try_strptime(substr(key, 1, 8), '%Y%m%d') AS DATE) AS d FROM store_writes)
)

SELECT key, arg_max(value, write_seq) AS value, max(write_seq) AS write_seq,
       arg_max(written_at, write_seq) AS written_at
FROM store_writes GROUP BY key

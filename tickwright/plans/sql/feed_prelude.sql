-- Shared steps of the feed checks, in DuckDB SQL over the landed tables.
-- frames: one row per msg_id; admission: the lenient rejection reason;
-- flat: one row per trade element of admitted frames, fields typed as the
-- engine types them; closes: previous close per (day, symbol); winners:
-- keep-latest dedup with nulls handled; running: running daily extremes per
-- (symbol, day, frame); enriched_base / enriched: the flagship rows;
-- snapshot: the typed statistics store after all writes.
frames AS (
    SELECT msg_id, any_value(received_at) AS received_at, any_value(value) AS value
    FROM raw_messages GROUP BY msg_id
),
admission AS (
    SELECT msg_id, received_at, value,
           CASE WHEN value IS NULL OR NOT json_valid(value) THEN 'malformed'
                WHEN json_type(value) <> 'OBJECT' THEN 'malformed'
                WHEN json_extract(value, '$.type') IS NULL THEN 'no_type'
                WHEN json_type(value, '$.type') = 'VARCHAR'
                     AND json_extract_string(value, '$.type') = 'ping' THEN 'ping'
           END AS reason
    FROM frames
),
elements AS (
    SELECT a.msg_id, CAST(g.i AS INTEGER) AS pos,
           json_extract(a.value, '$.data[' || g.i || ']') AS e,
           CASE WHEN json_type(a.value, '$.type') = 'VARCHAR'
                THEN json_extract_string(a.value, '$.type') END AS trade_type
    FROM admission a,
         LATERAL (SELECT unnest(range(
             CASE WHEN json_type(a.value, '$.data') = 'ARRAY'
                  THEN CAST(json_array_length(a.value, '$.data') AS BIGINT) ELSE 0 END)) AS i) g
    WHERE a.reason IS NULL
),
fields AS (
    SELECT msg_id, pos, trade_type, json_type(e) = 'OBJECT' AS is_obj,
           json_type(e, '$.s') AS s_type, json_extract_string(e, '$.s') AS s_text,
           json_type(e, '$.p') AS p_type,
           CASE WHEN json_type(e, '$.p') = 'VARCHAR' THEN trim(json_extract_string(e, '$.p'), E' \t\r\n')
                ELSE json_extract(e, '$.p')::VARCHAR END AS p_text,
           json_type(e, '$.v') AS v_type,
           CASE WHEN json_type(e, '$.v') = 'VARCHAR' THEN trim(json_extract_string(e, '$.v'), E' \t\r\n')
                ELSE json_extract(e, '$.v')::VARCHAR END AS v_text,
           json_type(e, '$.t') AS t_type,
           CASE WHEN json_type(e, '$.t') = 'VARCHAR' THEN trim(json_extract_string(e, '$.t'), E' \t\r\n')
                ELSE json_extract(e, '$.t')::VARCHAR END AS t_text
    FROM elements
),
flat AS (
    SELECT msg_id, pos,
           CASE WHEN is_obj AND s_type = 'VARCHAR' THEN s_text END AS symbol,
           CASE WHEN is_obj AND p_type IN ('VARCHAR', 'DOUBLE', 'BIGINT', 'UBIGINT')
                 AND regexp_full_match(p_text, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                THEN TRY_CAST(p_text AS DOUBLE) END AS price,
           CASE WHEN is_obj AND v_type IN ('VARCHAR', 'DOUBLE', 'BIGINT', 'UBIGINT')
                 AND regexp_full_match(v_text, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                THEN TRY_CAST(v_text AS DOUBLE) END AS volume,
           trade_type,
           CASE WHEN is_obj AND t_type IN ('VARCHAR', 'DOUBLE', 'BIGINT', 'UBIGINT')
                 AND regexp_full_match(t_text, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                THEN TRY_CAST(trunc(TRY_CAST(t_text AS DECIMAL(38, 18))) AS BIGINT) END AS ts
    FROM fields
),
flat_days AS (
    SELECT *, CASE WHEN ts BETWEEN -62135596800000 AND 253402300799999
                   THEN DATE '1970-01-01' + CAST(floor(ts / 86400000.0) AS INTEGER) END AS day
    FROM flat
),
quotes_checked AS (
    SELECT *,
           CASE WHEN status <> 200 THEN 'status'
                WHEN NOT coalesce(json_valid(body), false) OR json_type(body) <> 'OBJECT' THEN 'bad_body'
                WHEN pc_text IS NULL THEN 'no_pc'
                WHEN pc = 0 THEN 'zero_pc'
                WHEN pc IS NULL THEN 'bad_pc'
           END AS reason
    FROM (
        SELECT *, CASE WHEN regexp_full_match(pc_text, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                       THEN TRY_CAST(pc_text AS DOUBLE) END AS pc
        FROM (
            SELECT *, CASE WHEN NOT coalesce(json_valid(body), false) THEN NULL
                           WHEN json_type(body, '$.pc') = 'VARCHAR'
                               THEN trim(json_extract_string(body, '$.pc'), E' \t\r\n')
                           WHEN json_type(body, '$.pc') = 'NULL' THEN NULL
                           ELSE json_extract(body, '$.pc')::VARCHAR END AS pc_text
            FROM quote_responses
        )
    )
),
closes AS (
    SELECT day, symbol, previous_close FROM (
        SELECT day, symbol, pc AS previous_close,
               row_number() OVER (PARTITION BY day, symbol
                                  ORDER BY requested_at DESC, quote_id DESC) AS rn
        FROM quotes_checked WHERE reason IS NULL
    ) WHERE rn = 1
),
winners AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY symbol, price, volume
                                     ORDER BY ts DESC NULLS LAST, msg_id, pos) AS rn
        FROM flat_days
    ) WHERE rn = 1 AND symbol IS NOT NULL AND price IS NOT NULL AND volume IS NOT NULL
),
events AS (
    SELECT symbol, day, msg_id, max(price) AS hi, min(price) AS lo
    FROM flat_days WHERE symbol IS NOT NULL AND day IS NOT NULL AND price IS NOT NULL
    GROUP BY ALL
),
running AS (
    SELECT symbol, day, msg_id, max(hi) OVER w AS high, min(lo) OVER w AS low
    FROM events
    WINDOW w AS (PARTITION BY symbol, day ORDER BY msg_id
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
enriched_base AS (
    SELECT w.msg_id, w.pos, w.symbol, w.price, w.volume, w.day, r.high, r.low, c.previous_close,
           coalesce(w.trade_type, 'UNKNOWN') AS trade_type, w.ts
    FROM winners w
    LEFT JOIN running r ON r.symbol = w.symbol AND r.day = w.day AND r.msg_id = w.msg_id
    LEFT JOIN closes c ON c.symbol = w.symbol AND c.day = w.day
),
enriched AS (
    SELECT msg_id, pos, symbol, price, volume, coalesce(high, 0.0) AS high, coalesce(low, 0.0) AS low,
           coalesce(previous_close, 0.0) AS previous_close,
           price - coalesce(previous_close, 0.0) AS price_change,
           CASE WHEN coalesce(previous_close, 0.0) <> 0
                THEN (price - previous_close) / previous_close * 100 END AS change_percentage,
           trade_type, ts
    FROM enriched_base
),
store_parsed AS (
    SELECT write_seq, written_at, d AS day,
           regexp_extract(key, '^([0-9]{8})-(.+)-(high|low|pc)$', 2) AS symbol,
           regexp_extract(key, '^([0-9]{8})-(.+)-(high|low|pc)$', 3) AS field,
           CASE WHEN regexp_full_match(trim(value, E' \t\r\n'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                THEN TRY_CAST(trim(value, E' \t\r\n') AS DOUBLE) END AS number
    FROM (SELECT *, TRY_CAST(try_strptime(substr(key, 1, 8), '%Y%m%d') AS DATE) AS d FROM store_writes)
    WHERE regexp_full_match(key, '([0-9]{8})-(.+)-(high|low|pc)') AND d IS NOT NULL
),
snapshot AS (
    SELECT k.day, k.symbol,
           max(l.number) FILTER (WHERE l.field = 'high') AS high,
           max(l.number) FILTER (WHERE l.field = 'low') AS low,
           max(l.number) FILTER (WHERE l.field = 'pc') AS previous_close
    FROM (SELECT DISTINCT day, symbol FROM store_parsed) k
    LEFT JOIN (SELECT day, symbol, field, arg_max_null(number, write_seq) AS number
               FROM store_parsed GROUP BY ALL) l USING (day, symbol)
    GROUP BY k.day, k.symbol
),
extremes_daily AS (
    SELECT day, symbol, max(price) AS high, min(price) AS low, count(*) AS trades
    FROM flat_days
    WHERE symbol IS NOT NULL AND price IS NOT NULL AND ts IS NOT NULL
    GROUP BY day, symbol
),
summary AS (
    SELECT msg_id,
           arg_min(symbol, pos) FILTER (WHERE pos = 0) AS first_symbol,
           max(price) AS max_price,
           CAST(count(*) AS INTEGER) AS trades,
           arg_min(ts, pos) FILTER (WHERE pos = 0) AS first_ts
    FROM flat GROUP BY msg_id
),
credits AS (
    SELECT first_symbol AS symbol,
           DATE '1970-01-01' + CAST(floor(first_ts / 86400000.0) AS INTEGER) AS day,
           msg_id, max_price AS credit
    FROM summary
    WHERE first_symbol IS NOT NULL AND first_ts IS NOT NULL AND max_price IS NOT NULL
),
credit_running AS (
    SELECT symbol, day, msg_id, max(credit) OVER w AS high, min(credit) OVER w AS low
    FROM credits
    WINDOW w AS (PARTITION BY symbol, day ORDER BY msg_id
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
changelog AS (
    SELECT * FROM (
        SELECT *, count(*) OVER w AS earlier, max(ts) OVER w AS best_ts
        FROM flat_days
        WINDOW w AS (PARTITION BY symbol, price, volume ORDER BY msg_id, pos
                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
    ) WHERE earlier = 0 OR (ts IS NOT NULL AND (best_ts IS NULL OR ts > best_ts))
),
changelog_enriched AS (
    SELECT l.msg_id, l.pos, l.symbol, l.price, l.volume,
           coalesce(r.high, 0.0) AS high, coalesce(r.low, 0.0) AS low,
           coalesce(c.previous_close, 0.0) AS previous_close,
           l.price - coalesce(c.previous_close, 0.0) AS price_change,
           CASE WHEN coalesce(c.previous_close, 0.0) <> 0
                THEN (l.price - c.previous_close) / c.previous_close * 100 END AS change_percentage,
           coalesce(l.trade_type, 'UNKNOWN') AS trade_type, l.ts, l.day
    FROM changelog l
    LEFT JOIN running r ON r.symbol = l.symbol AND r.day = l.day AND r.msg_id = l.msg_id
    LEFT JOIN closes c ON c.symbol = l.symbol AND c.day = l.day
    WHERE l.symbol IS NOT NULL AND l.price IS NOT NULL AND l.volume IS NOT NULL
)

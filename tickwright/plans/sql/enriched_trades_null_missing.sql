SELECT symbol, price, volume, high, low, previous_close,
       price - previous_close AS price_change,
       CASE WHEN previous_close <> 0 THEN (price - previous_close) / previous_close * 100 END
           AS change_percentage,
       trade_type, ts
FROM enriched_base

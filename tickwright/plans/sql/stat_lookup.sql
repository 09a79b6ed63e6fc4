SELECT w.symbol, w.price, w.volume, w.day, coalesce(s.high, 0.0) AS high, coalesce(s.low, 0.0) AS low,
       coalesce(s.previous_close, 0.0) AS previous_close
FROM winners w LEFT JOIN snapshot s ON s.day = w.day AND s.symbol = w.symbol

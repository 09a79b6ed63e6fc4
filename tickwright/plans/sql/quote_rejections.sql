SELECT quote_id, day, symbol, status, reason FROM quotes_checked WHERE reason IS NOT NULL

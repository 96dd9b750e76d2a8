SELECT DISTINCT * FROM market_trades WHERE symbol IS NOT NULL AND ts IS NOT NULL AND price > 0 AND trade_size > 0

SELECT DISTINCT ON (symbol, ts) *
FROM market_quotes
WHERE symbol IS NOT NULL AND ts IS NOT NULL AND bid_price > 0 AND bid_price <= ask_price
ORDER BY quote_seq DESC

-- uses: standing_quotes
SELECT trade_seq, t.ts, t.symbol, price, quote_seq, bid_price, ask_price,
       (epoch_us(t.ts) - epoch_us(q.ts)) / 1e6 AS quote_age_seconds,
       if(price > 0, ['sell', 'mid', 'buy'][sign(2 * price - bid_price - ask_price) + 2], NULL) AS side
FROM (SELECT DISTINCT * FROM market_trades) t
ASOF LEFT JOIN standing_quotes q ON q.symbol = t.symbol AND t.ts >= q.ts

SELECT trade_seq, t.ts, t.symbol, price, count(*) AS quote_count, min(bid_price) AS lowest_bid,
       max(ask_price) AS highest_ask, price < min(bid_price) OR price > max(ask_price) AS outside_quotes
FROM (SELECT DISTINCT * FROM market_trades WHERE received_at <= ts + INTERVAL 1 HOUR) t
JOIN (SELECT DISTINCT * FROM market_quotes WHERE received_at <= ts + INTERVAL 1 HOUR) q
  ON q.symbol = t.symbol AND q.ts BETWEEN t.ts - INTERVAL 10 SECOND AND t.ts
WHERE price > 0 AND bid_price > 0 AND bid_price <= ask_price
GROUP BY 1, 2, 3, 4

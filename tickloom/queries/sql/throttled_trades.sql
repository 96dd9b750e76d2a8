WITH RECURSIVE clock AS (
    SELECT symbol, unnest([250, 1000, 5000]) AS interval_ms, min(received_at) AS kept_at FROM market_trades
    GROUP BY symbol
    UNION ALL
    SELECT t.symbol, interval_ms, min(received_at)
    FROM clock c JOIN market_trades t
      ON t.symbol IS NOT DISTINCT FROM c.symbol AND received_at >= kept_at + to_milliseconds(interval_ms)
    GROUP BY 1, 2
)
SELECT DISTINCT ON (t.symbol, interval_ms, received_at) interval_ms, trade_seq, received_at, ts, t.symbol, price,
       trade_size
FROM clock c JOIN market_trades t ON t.symbol IS NOT DISTINCT FROM c.symbol AND received_at = kept_at
ORDER BY trade_seq

WITH RECURSIVE clock AS (
    SELECT symbol, min(ts) AS kept_at FROM stock_prices GROUP BY 1
    UNION ALL
    SELECT t.symbol, min(ts)
    FROM clock c JOIN stock_prices t ON t.symbol IS NOT DISTINCT FROM c.symbol AND ts >= kept_at + INTERVAL 1 SECOND
    GROUP BY 1
)
SELECT DISTINCT ON (t.symbol, ts) seq, ts, t.symbol, price, volume, event_type
FROM clock c JOIN stock_prices t ON t.symbol IS NOT DISTINCT FROM c.symbol AND ts = kept_at
ORDER BY seq

SELECT bucket AS ts, symbol, last(price ORDER BY t.ts, seq) AS current_price,
       first(price ORDER BY t.ts, seq) AS open_price,
       max(price) AS high_price, min(price) AS low_price, sum(volume)::BIGINT AS volume_10sec, count(*) AS tick_count,
       refreshed
FROM (
    SELECT *, time_bucket(INTERVAL 10 SECOND, ts) AS bucket, max(ingested_at) OVER () AS present,
           bucket >= present - INTERVAL 2 HOUR AND bucket + INTERVAL 10 SECOND <= present + INTERVAL 1 HOUR AS refreshed
    FROM stock_prices
) t
WHERE refreshed OR ingested_at <= present - INTERVAL 1 HOUR
GROUP BY bucket, symbol, refreshed

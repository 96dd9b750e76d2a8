SELECT time_bucket(INTERVAL 10 SECOND, t.ts) AS ts, symbol,
       last(price ORDER BY t.ts, seq) AS current_price, first(price ORDER BY t.ts, seq) AS open_price,
       max(price) AS high_price, min(price) AS low_price, sum(volume)::BIGINT AS volume_10sec, count(*) AS tick_count,
       if(t.ts >= cutoff, 'live', 'stored') AS origin
FROM (SELECT *, time_bucket(INTERVAL 10 SECOND, max(ingested_at) OVER () - INTERVAL 1 HOUR) AS cutoff
      FROM stock_prices) t
WHERE t.ts >= cutoff OR ingested_at < cutoff
GROUP BY 1, 2, origin

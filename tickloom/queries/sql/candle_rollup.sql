SELECT width_seconds, time_bucket(to_seconds(width_seconds), t.ts) AS ts, symbol,
       first(price ORDER BY t.ts, seq) AS open_price, max(price) AS high_price, min(price) AS low_price,
       last(price ORDER BY t.ts, seq) AS close_price, sum(t.volume)::BIGINT AS volume, count(*) AS tick_count,
       sum(t.volume * price)::DOUBLE / nullif(sum(t.volume), 0) AS vwap
FROM (SELECT *, unnest([60, 300, 3600, 86400]) AS width_seconds FROM stock_prices) t
GROUP BY 1, 2, 3

-- uses: bucketed_ticks
SELECT family || '_bars' AS bar_table, bucket AS ts, symbol, count(*) AS tick_count, sum(volume)::BIGINT AS volume,
       if(family = 'trade', NULL, last(price ORDER BY t.ts, seq)) AS current_price,
       if(family = 'risk', stddev_samp(price), NULL) AS price_stddev,
       if(family = 'momentum', count(DISTINCT price), NULL) AS unique_prices
FROM bucketed_ticks t
WHERE ingested_at <= t.ts + INTERVAL 1 HOUR
GROUP BY family, bucket, symbol

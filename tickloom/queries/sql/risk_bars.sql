SELECT time_bucket(INTERVAL 20 SECOND, t.ts) AS ts, symbol,
       last(price ORDER BY t.ts, seq) AS current_price, avg(price) AS avg_price_20sec,
       stddev_samp(price) AS price_stddev_20sec, max(price) AS high_20sec, min(price) AS low_20sec,
       count(*) AS price_updates_20sec, sum(volume)::BIGINT AS volume_20sec,
       100 * (max(price) - min(price))::DOUBLE / nullif(avg(price), 0) AS volatility_pct_20sec,
       sum(volume * price)::DOUBLE / nullif(sum(volume), 0) AS vwap_20sec
FROM stock_prices t
GROUP BY 1, 2

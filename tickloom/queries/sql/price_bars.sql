SELECT time_bucket(INTERVAL 10 SECOND, t.ts) AS ts, symbol,
       last(price ORDER BY t.ts, seq) AS current_price, first(price ORDER BY t.ts, seq) AS open_price,
       max(price) AS high_price, min(price) AS low_price,
       sum(volume)::BIGINT AS volume_10sec, sum(trade_count)::BIGINT AS trades_10sec, count(*) AS tick_count,
       (max(price) - min(price))::DECIMAL(19, 6) AS price_range_10sec, avg(price) AS avg_price_10sec,
       sum(volume * price)::DOUBLE / nullif(sum(volume), 0) AS vwap_10sec
FROM stock_prices t
GROUP BY 1, 2

SELECT time_bucket(INTERVAL 15 SECOND, t.ts) AS ts, symbol,
       last(price ORDER BY t.ts, seq) AS current_price, first(price ORDER BY t.ts, seq) AS period_open,
       max(price) AS high_15sec, min(price) AS low_15sec,
       sum(volume)::BIGINT AS volume_15sec, sum(trade_count)::BIGINT AS trades_15sec, count(*) AS tick_count_15sec,
       avg(volume) AS avg_volume_per_trade, count(DISTINCT price) AS unique_prices,
       (max(price) - min(price))::DECIMAL(19, 6) AS price_spread
FROM stock_prices t
GROUP BY 1, 2

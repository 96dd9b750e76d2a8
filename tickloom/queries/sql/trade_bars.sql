SELECT time_bucket(INTERVAL 30 SECOND, ts) AS ts, symbol,
       sum(trade_count)::BIGINT AS trades_30sec, count(*) AS ticks_30sec,
       avg(trade_count) AS avg_trades_per_tick, sum(volume)::BIGINT AS volume_30sec
FROM stock_prices
GROUP BY 1, 2

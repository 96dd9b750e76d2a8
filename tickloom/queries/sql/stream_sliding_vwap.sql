-- uses: sized_trades
SELECT window_start, symbol, count(*) AS trades, sum(trade_size)::BIGINT AS volume,
       sum(price * trade_size)::DOUBLE / sum(trade_size) AS vwap
FROM (SELECT *, time_bucket(INTERVAL 1 MINUTE, ts) - to_minutes(unnest(range(5))) AS window_start FROM sized_trades)
WHERE received_at <= ts + INTERVAL 1 HOUR
GROUP BY 1, 2

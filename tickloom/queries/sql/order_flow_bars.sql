-- uses: sized_trades
WITH moves AS (
    SELECT *, nullif(sign(price - lag(price) OVER (PARTITION BY symbol ORDER BY ts, trade_seq)), 0) AS move
    FROM sized_trades
), bars AS (
    SELECT time_bucket(INTERVAL 15 SECOND, ts) AS ts, symbol, sum(if(side = 1, trade_size, 0))::BIGINT AS buy_volume,
           sum(if(side = -1, trade_size, 0))::BIGINT AS sell_volume,
           sum(if(side IS NULL, trade_size, 0))::BIGINT AS unsigned_volume
    FROM (SELECT *, last_value(move IGNORE NULLS) OVER (PARTITION BY symbol ORDER BY ts, trade_seq) AS side FROM moves)
    GROUP BY 1, 2
)
SELECT *, (buy_volume - sell_volume) / nullif(buy_volume + sell_volume, 0) AS imbalance,
       (sum(buy_volume - sell_volume) OVER (PARTITION BY symbol ORDER BY ts))::BIGINT AS cumulative_delta
FROM bars

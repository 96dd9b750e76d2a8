-- uses: priced_ticks
WITH bars AS (
    SELECT time_bucket(INTERVAL 10 SECOND, t.ts) AS ts, symbol,
           last(price ORDER BY t.ts, seq) AS current_price, first(price ORDER BY t.ts, seq) AS open_price,
           max(price) AS high_price, min(price) AS low_price, sum(volume)::BIGINT AS volume_10sec,
           count(*) AS tick_count
    FROM priced_ticks t
    GROUP BY 1, 2
), gaps AS (
    SELECT ts, symbol, current_price AS c,
           (epoch_us(lead(ts) OVER (PARTITION BY symbol ORDER BY ts)) - epoch_us(ts)) // 10000000 AS steps
    FROM bars
)
SELECT *, false AS filled FROM bars
UNION ALL
SELECT ts + to_seconds(10 * unnest(range(1, steps))), symbol, c, c, c, c, 0, 0, true FROM gaps WHERE steps <= 31

-- uses: clean_ticks, dedup_ticks
WITH bars AS (
    SELECT time_bucket(INTERVAL 10 SECOND, t.ts) AS ts, symbol, last(price ORDER BY t.ts, seq) AS c,
           sum(volume)::BIGINT AS v
    FROM clean_ticks t SEMI JOIN dedup_ticks USING (seq)
    GROUP BY 1, 2
)
SELECT b.ts, b.symbol, b.c AS current_price, b.v AS volume_10sec, 100 * (b.c - m1.c)::DOUBLE / m1.c AS pct_change_1min,
       100 * (b.c - m3.c)::DOUBLE / m3.c AS pct_change_3min, 100 * (b.c - m5.c)::DOUBLE / m5.c AS pct_change_5min
FROM bars b
ASOF LEFT JOIN bars m1 ON m1.symbol = b.symbol AND b.ts - INTERVAL 1 MINUTE >= m1.ts
ASOF LEFT JOIN bars m3 ON m3.symbol = b.symbol AND b.ts - INTERVAL 3 MINUTE >= m3.ts
ASOF LEFT JOIN bars m5 ON m5.symbol = b.symbol AND b.ts - INTERVAL 5 MINUTE >= m5.ts

WITH bars AS (
    SELECT time_bucket(INTERVAL 30 SECOND, ts) AS ts, symbol, sum(trade_count)::BIGINT AS t
    FROM stock_prices
    WHERE ingested_at <= ts + INTERVAL 1 HOUR
    GROUP BY 1, 2
), history AS (
    SELECT *, lag(t) OVER w AS t1, lag(t, 2) OVER w AS t2, (sum(t) OVER w)::BIGINT AS total,
           sum(t) OVER (w ROWS 4 PRECEDING) AS s, count(*) OVER (w ROWS 4 PRECEDING) AS n
    FROM bars
    WINDOW w AS (PARTITION BY symbol ORDER BY ts)
)
SELECT ts, symbol, t AS trades_30sec, total AS cumulative_trades, s / n AS avg_trades_150sec,
       if(t1 > 0, 100 * (t - t1) / t1, 0) AS trade_growth_pct,
       CASE sign(t - t1) WHEN 1 THEN if(t1 > t2, 'ACCELERATING', 'GROWING') WHEN -1 THEN 'DECLINING'
            ELSE 'STABLE' END AS trade_momentum,
       CASE WHEN 10 * t * n > 15 * s THEN 'HIGH' WHEN 10 * t * n > 12 * s THEN 'ELEVATED'
            WHEN 10 * t * n < 8 * s THEN 'LOW' ELSE 'NORMAL' END || '_ACTIVITY' AS activity_level
FROM history

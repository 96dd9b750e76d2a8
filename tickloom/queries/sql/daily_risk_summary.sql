-- uses: priced_ticks
WITH bars AS (
    SELECT symbol, trading_day, time_bucket(INTERVAL 20 SECOND, ts) AS bucket, last(price ORDER BY ts, seq)::DOUBLE AS c
    FROM priced_ticks
    GROUP BY 1, 2, 3
)
SELECT symbol, trading_day, count(*) AS bar_count, 100 * sqrt(sum(step * step)) AS realized_volatility_pct,
       max(100 * (peak - c) / peak) AS max_drawdown_pct
FROM (
    SELECT *, ln(c / lag(c) OVER w) AS step, max(c) OVER w AS peak
    FROM bars WINDOW w AS (PARTITION BY symbol, trading_day ORDER BY bucket)
)
GROUP BY 1, 2

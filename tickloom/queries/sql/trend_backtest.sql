-- uses: momentum_analytics
WITH turns AS (
    SELECT symbol, ts, current_price AS c, trend_strength
    FROM momentum_analytics
    WHERE symbol IS NOT NULL AND current_price > 0 AND trend_strength LIKE 'STRONG%'
    QUALIFY trend_strength <> lag(trend_strength, 1, 'STRONG_BEARISH') OVER (PARTITION BY symbol ORDER BY ts)
)
SELECT symbol, ts AS entry_ts, c AS entry_price, lead(ts) OVER w AS exit_ts, lead(c) OVER w AS exit_price,
       100 * (lead(c) OVER w - c)::DOUBLE / c AS return_pct
FROM turns
WINDOW w AS (PARTITION BY symbol ORDER BY ts)
QUALIFY trend_strength = 'STRONG_BULLISH'

WITH bars AS (
    SELECT time_bucket(INTERVAL 10 SECOND, t.ts) AS ts, symbol,
           (min(t.ts) AT TIME ZONE 'America/New_York')::DATE AS day,
           last(price ORDER BY t.ts, seq) AS c, first(price ORDER BY t.ts, seq) AS o, max(price) AS h, min(price) AS l,
           sum(volume) AS v
    FROM tick_history t WHERE symbol IS NOT NULL AND price > 0
    GROUP BY 1, 2
), actions AS (
    SELECT a.symbol, effective_date, if(split_ratio > 0, split_ratio, 1)::DOUBLE AS r,
           if(dividend > 0 AND dividend < arg_max(c, ts), 1 - dividend::DOUBLE / arg_max(c, ts)::DOUBLE, 1) AS d
    FROM corporate_actions a JOIN bars b ON a.symbol = b.symbol AND day < effective_date
    WHERE effective_date <= DATE '2025-10-29'
    GROUP BY action_id, a.symbol, effective_date, split_ratio, dividend
), factors AS (
    SELECT b.*, coalesce(product(d / r), 1) AS f, coalesce(product(r), 1) AS g
    FROM bars b LEFT JOIN actions a ON a.symbol = b.symbol AND day < effective_date
    GROUP BY ALL
)
SELECT ts, symbol, c AS current_price, f AS price_factor, g AS volume_factor, o * f AS adj_open, h * f AS adj_high,
       l * f AS adj_low, c * f AS adj_close, v * g AS adj_volume,
       100 * (c * f / lag(c * f) OVER (PARTITION BY symbol ORDER BY ts) - 1) AS return_pct
FROM factors

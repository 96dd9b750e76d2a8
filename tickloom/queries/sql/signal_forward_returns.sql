-- uses: momentum_analytics
WITH bars AS (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY ts) AS n,
           (ts AT TIME ZONE 'America/New_York')::DATE AS day
    FROM momentum_analytics
), pairs AS (
    SELECT a.trend_strength, a.volume_classification, horizon_bars,
           100 * (b.current_price - a.current_price)::DOUBLE / a.current_price AS r
    FROM (SELECT *, unnest([1, 4, 20]) AS horizon_bars FROM bars) a
    JOIN bars b ON b.symbol = a.symbol AND b.n = a.n + horizon_bars AND b.day = a.day
    WHERE a.current_price > 0 AND b.current_price > 0
)
SELECT trend_strength, volume_classification, horizon_bars, count(*) AS signals, avg(r) AS mean_return_pct,
       median(r) AS median_return_pct, avg((r > 0)::INTEGER) AS up_share
FROM pairs
GROUP BY 1, 2, 3

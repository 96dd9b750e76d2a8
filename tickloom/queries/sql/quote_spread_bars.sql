-- uses: standing_quotes
WITH spans AS (
    SELECT *, least(lead(ts) OVER (PARTITION BY symbol ORDER BY ts), ts + INTERVAL 1 MINUTE) AS until
    FROM standing_quotes
), pieces AS (
    SELECT *, (epoch_us(least(until, bucket + INTERVAL 1 MINUTE)) - epoch_us(greatest(ts, bucket))) / 1e6 AS weight
    FROM (SELECT *, time_bucket(INTERVAL 1 MINUTE, ts) + to_minutes(unnest([0, 1])) AS bucket FROM spans)
)
SELECT bucket AS ts, symbol, sum(weight) AS quoted_seconds,
       sum(weight * (ask_price - bid_price)) / sum(weight) AS avg_spread,
       sum(weight * 20000 * (ask_price - bid_price) / (ask_price + bid_price)) / sum(weight) AS avg_spread_bps
FROM pieces
WHERE weight > 0
GROUP BY bucket, symbol

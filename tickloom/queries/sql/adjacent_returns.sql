-- uses: priced_ticks
WITH bars AS (
    SELECT symbol, time_bucket(INTERVAL 10 SECOND, ts) AS bucket, last(price ORDER BY ts, seq) AS c
    FROM priced_ticks GROUP BY 1, 2
)
SELECT b.symbol, b.bucket, 100 * (b.c - a.c)::DOUBLE / a.c AS unclipped, least(1, greatest(-1, unclipped)) AS r
FROM bars a JOIN bars b ON b.symbol = a.symbol AND b.bucket = a.bucket + INTERVAL 10 SECOND

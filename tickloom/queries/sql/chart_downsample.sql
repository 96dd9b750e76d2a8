-- uses: priced_ticks
SELECT seq, symbol, bucket_start, ts, price
FROM (SELECT *, time_bucket(INTERVAL 5 MINUTE, ts) AS bucket_start FROM priced_ticks)
WINDOW pixel AS (PARTITION BY symbol, bucket_start)
QUALIFY 1 IN (row_number() OVER (pixel ORDER BY ts, seq), row_number() OVER (pixel ORDER BY ts DESC, seq DESC),
              row_number() OVER (pixel ORDER BY price, ts, seq), row_number() OVER (pixel ORDER BY price DESC, ts, seq))

-- uses: bucketed_ticks
SELECT family || unnest(['_bars', '_analytics']) AS view_name, count(DISTINCT (bucket, symbol)) AS row_count,
       count(DISTINCT symbol) AS symbol_count, max(bucket) AS latest_ts,
       (epoch_us(max(ingested_at)) - epoch_us(max(bucket))) / 1e6 AS lag_seconds
FROM bucketed_ticks
GROUP BY family

SELECT symbol, listed IS NOT NULL AS subscribed, coalesce(bars, 0) AS bar_count, latest_ts,
       ((SELECT epoch_us(max(ingested_at)) FROM stock_prices) - epoch_us(latest_ts)) / 1e6 AS lag_seconds,
       coalesce((SELECT max(ingested_at) FROM stock_prices) > latest_ts + INTERVAL 1 MINUTE, true) AS stale
FROM (
    SELECT symbol, count(DISTINCT time_bucket(INTERVAL 10 SECOND, ts)) AS bars,
           time_bucket(INTERVAL 10 SECOND, max(ts)) AS latest_ts
    FROM stock_prices WHERE symbol IS NOT NULL GROUP BY 1
)
FULL JOIN (SELECT DISTINCT symbol, true AS listed FROM watchlists WHERE list_name = 'default') USING (symbol)

-- uses: priced_ticks
SELECT seq, ts, symbol, price, (sum(greatest(volume, 0)) OVER w)::BIGINT AS window_volume,
       (sum(greatest(volume, 0) * price) OVER w)::DOUBLE / nullif(window_volume, 0) AS vwap_5min,
       100 * (price / vwap_5min - 1) AS price_vs_vwap_pct
FROM priced_ticks
WINDOW w AS (PARTITION BY symbol ORDER BY epoch_us(ts) RANGE 299999999 PRECEDING)

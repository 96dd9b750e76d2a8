-- uses: decoded_records
SELECT time_bucket(INTERVAL 10 SECOND, t.ts) AS ts, symbol,
       last(price ORDER BY t.ts, partition_no, offset_no) AS current_price,
       first(price ORDER BY t.ts, partition_no, offset_no) AS open_price, max(price) AS high_price,
       min(price) AS low_price,
       sum(volume)::BIGINT AS volume_10sec, sum(trade_count)::BIGINT AS trades_10sec, count(*) AS tick_count,
       sum(volume * price)::DOUBLE / nullif(sum(volume), 0) AS vwap_10sec
FROM decoded_records t
WHERE reason IS NULL AND sent_at <= t.ts + INTERVAL 1 HOUR
GROUP BY 1, 2

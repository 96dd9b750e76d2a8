-- uses: feed_messages, published_messages, normalize_aggregates, normalize_trades, normalize_quotes
WITH events AS (
    SELECT * REPLACE (close_price AS price) FROM normalize_aggregates
    UNION ALL BY NAME SELECT frame_id, msg_index, event_type, symbol, ts, price, trade_size AS volume
    FROM normalize_trades
    UNION ALL BY NAME SELECT frame_id, msg_index, event_type, symbol, ts FROM normalize_quotes
    UNION ALL BY NAME
    SELECT frame_id, msg_index, m ->> 'ev' AS event_type, msg_key AS symbol,
           epoch_ms(try_cast(if(json_exists(m, '$.t'), m ->> 't', m ->> 's') AS BIGINT)) AT TIME ZONE 'UTC' AS ts
    FROM feed_messages JOIN published_messages USING (frame_id, msg_index) WHERE kind = 'other'
    UNION ALL BY NAME
    SELECT frame_id, msg_index, kind AS event_type, 'UNKNOWN' AS symbol, date_trunc('millisecond', received_at) AS ts
    FROM feed_messages WHERE kind = 'unknown'
)
SELECT sent_at, coalesce(ts, sent_at) AS ts, symbol, coalesce(price, 0) AS price, coalesce(volume, 0) AS volume,
       coalesce(open_price, 0) AS open_price, coalesce(high_price, 0) AS high_price,
       coalesce(low_price, 0) AS low_price,
       coalesce(close_price, 0) AS close_price, coalesce(vwap, 0) AS vwap,
       coalesce(accumulated_volume, 0) AS accumulated_volume, coalesce(trade_count, 0)::INTEGER AS trade_count,
       event_type
FROM events JOIN published_messages USING (frame_id, msg_index)
WHERE try_cast(coalesce(trade_count, 0) AS INTEGER) IS NOT NULL

-- uses: feed_messages
SELECT frame_id, msg_index, 'aggregate' AS event_type, symbol,
       epoch_ms(try_cast(v[1] AS BIGINT)) AT TIME ZONE 'UTC' AS ts, try_cast(v[2] AS DECIMAL(18, 6)) AS price,
       try_cast(v[3] AS DECIMAL(18, 6)) AS open_price, try_cast(v[4] AS DECIMAL(18, 6)) AS high_price,
       try_cast(v[5] AS DECIMAL(18, 6)) AS low_price, try_cast(v[6] AS DECIMAL(18, 6)) AS close_price,
       try_cast(v[7] AS BIGINT) AS volume, try_cast(v[8] AS DECIMAL(18, 6)) AS vwap,
       try_cast(v[9] AS BIGINT) AS accumulated_volume, try_cast(v[10] AS BIGINT) AS trade_count
FROM (
    SELECT frame_id, msg_index, m ->> '$.symbol' AS symbol,
           m ->> ['start_timestamp', 'close', 'open', 'high', 'low', 'close', 'volume', 'vwap', 'accumulated_volume',
                  'average_size'] AS v
    FROM feed_messages WHERE kind = 'typed_aggregate'
    UNION ALL
    SELECT frame_id, msg_index, sym,
           [m ->> 's', NULL, m ->> 'o', m ->> 'h', m ->> 'l', m ->> 'c', m ->> 'v', m ->> 'vw', NULL, m ->> 'n']
    FROM feed_messages WHERE kind = 'compact_aggregate'
)

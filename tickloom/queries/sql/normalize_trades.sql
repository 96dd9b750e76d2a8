-- uses: feed_messages
SELECT frame_id, msg_index, kind AS event_type, sym AS symbol,
       epoch_ms(try_cast(m ->> 't' AS BIGINT)) AT TIME ZONE 'UTC' AS ts, try_cast(m ->> 'p' AS DECIMAL(18, 6)) AS price,
       try_cast(m ->> 's' AS BIGINT) AS trade_size, try_cast(m ->> 'x' AS BIGINT) AS exchange_id,
       try_cast(m -> 'c' AS INTEGER[]) AS conditions, m ->> 'i' AS trade_id
FROM feed_messages
WHERE kind = 'trade'

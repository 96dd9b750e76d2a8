-- uses: feed_messages
SELECT frame_id, msg_index, kind AS event_type, sym AS symbol,
       epoch_ms(try_cast(m ->> 't' AS BIGINT)) AT TIME ZONE 'UTC' AS ts,
       try_cast(m ->> 'bp' AS DECIMAL(18, 6)) AS bid_price, try_cast(m ->> 'bs' AS BIGINT) AS bid_size,
       try_cast(m ->> 'ap' AS DECIMAL(18, 6)) AS ask_price, try_cast(m ->> 'as' AS BIGINT) AS ask_size,
       try_cast(m ->> 'bx' AS BIGINT) AS bid_exchange, try_cast(m ->> 'ax' AS BIGINT) AS ask_exchange
FROM feed_messages
WHERE kind = 'quote'

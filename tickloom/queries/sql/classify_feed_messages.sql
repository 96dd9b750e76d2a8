-- uses: feed_messages
SELECT frame_id, msg_index, received_at, kind FROM feed_messages

-- uses: feed_messages
WITH RECURSIVE keyed AS (
    SELECT *, CASE WHEN kind = 'typed_aggregate' THEN m ->> '$.symbol'
                   WHEN kind = 'unknown' THEN 'unknown'
                   WHEN kind = 'other' AND NOT json_exists(m, '$.sym') AND NOT json_exists(m, '$.symbol') THEN 'unknown'
                   ELSE sym END AS msg_key
    FROM feed_messages WHERE kind <> 'status'
), clock AS (
    SELECT msg_key, min(received_at) AS sent_at FROM keyed GROUP BY 1
    UNION ALL
    SELECT k.msg_key, min(received_at)
    FROM clock c JOIN keyed k ON k.msg_key IS NOT DISTINCT FROM c.msg_key AND received_at >= sent_at + INTERVAL 1 SECOND
    GROUP BY 1
)
SELECT DISTINCT ON (k.msg_key, sent_at) frame_id, msg_index, sent_at, k.msg_key
FROM clock c JOIN keyed k ON k.msg_key IS NOT DISTINCT FROM c.msg_key AND received_at = sent_at
ORDER BY frame_id, msg_index

SELECT frame_id, (position - 1)::INTEGER AS msg_index, received_at, m,
       CASE WHEN (m ->> '$.event_type') = 'A' THEN 'typed_aggregate'
            WHEN json_exists(m, '$.ev') THEN
                CASE m ->> '$.ev' WHEN 'A' THEN 'compact_aggregate' WHEN 'T' THEN 'trade' WHEN 'Q' THEN 'quote'
                     WHEN 'status' THEN 'status' ELSE 'other' END
            WHEN m::VARCHAR ILIKE '%status%' THEN 'status' ELSE 'unknown' END AS kind,
       if(json_exists(m, '$.sym'), m ->> '$.sym', m ->> '$.symbol') AS sym
FROM (
    SELECT frame_id, received_at, coalesce(unnest(elements), 'null') AS m, generate_subscripts(elements, 1) AS position
    FROM (SELECT *, json_extract(if(json_valid(payload), payload, NULL), '$[*]') AS elements FROM feed_frames)
)

SELECT frame_id, received_at, payload,
       CASE WHEN payload IS NULL THEN 'null_payload' WHEN NOT json_valid(payload) THEN 'bad_json'
            WHEN json_type(payload) <> 'ARRAY' THEN 'not_array' END AS reason
FROM feed_frames
WHERE reason IS NOT NULL

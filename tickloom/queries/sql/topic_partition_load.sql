SELECT partition_no, count(*) AS records, coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS value_bytes,
       min(offset_no) AS first_offset, max(offset_no) AS last_offset,
       last_offset - first_offset + 1 - records AS missing_offsets, max(sent_at) AS last_sent_at,
       records / avg(count(*)) OVER () AS load
FROM topic_records
GROUP BY 1

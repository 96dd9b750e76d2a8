WITH parsed AS (
    SELECT *, if(json_valid(body), body, NULL)::JSON AS doc
    FROM (SELECT *, try(decode(msg_value)) AS body FROM topic_records)
), fields AS (
    SELECT *, doc ->> '$.timestamp' AS stamp,
           coalesce((doc -> '$.price')::VARCHAR, 'null') IN ('null', 'false', '0', '0.0', '-0.0', '""', '[]', '{}')
               AS no_price,
           list_transform(
               [if(no_price, doc ->> '$.close_price', doc ->> '$.price'), doc ->> '$.open_price',
                doc ->> '$.high_price',
                doc ->> '$.low_price', doc ->> '$.close_price', doc ->> '$.vwap'],
               lambda v: CASE WHEN v = 'true' THEN 1
                              WHEN isfinite(try_cast(v AS DOUBLE)) THEN try_cast(v AS DECIMAL(18, 6)) ELSE 0 END
           ) AS prices,
           list_transform(
               [(doc -> '$.volume')::VARCHAR, (doc -> '$.accumulated_volume')::VARCHAR,
                (doc -> '$.trade_count')::VARCHAR],
               lambda v: CASE WHEN v = 'true' THEN 1
                              WHEN regexp_full_match(v, '"? *[+-]?\d+ *"?') THEN try_cast(trim(v, '" ') AS BIGINT)
                              WHEN regexp_matches(v, '^-?\d') THEN try_cast(trunc(v::DOUBLE) AS BIGINT) ELSE 0 END
           ) AS counts
    FROM parsed
)
SELECT partition_no, offset_no, sent_at, msg_key, msg_value,
       CASE WHEN msg_value IS NULL THEN 'null_value' WHEN body IS NULL THEN 'bad_utf8' WHEN doc IS NULL THEN 'bad_json'
            WHEN json_type(doc) <> 'OBJECT' THEN 'not_object'
            WHEN list_count(prices) + list_count(counts) < 9 OR try_cast(counts[3] AS INTEGER) IS NULL
                THEN 'out_of_range'
       END AS reason,
       if(regexp_matches(stamp, '^\d{4}-\d\d-\d\d'),
          if(regexp_matches(stamp, '[T ].*[Z+-]'), try_cast(stamp AS TIMESTAMPTZ),
           try_cast(stamp AS TIMESTAMP) AT TIME ZONE 'UTC'),
          NULL) AS text_time,
       doc, no_price, coalesce(text_time, sent_at) AS ts,
       if(json_exists(doc, '$.symbol'), doc ->> '$.symbol', 'UNKNOWN') AS symbol,
       prices[1] AS price, counts[1] AS volume, prices[2] AS open_price, prices[3] AS high_price,
       prices[4] AS low_price,
       prices[5] AS close_price, prices[6] AS vwap, counts[2] AS accumulated_volume,
       try_cast(counts[3] AS INTEGER) AS trade_count,
       if(json_exists(doc, '$.event_type'), doc ->> '$.event_type', 'aggregate') AS event_type
FROM fields

-- uses: decoded_records
WITH live AS (
    SELECT *,
           if(json_type(doc, '$.timestamp') = 'UBIGINT' AND try_cast(doc ->> '$.timestamp' AS BIGINT) < 253402300800000,
              epoch_ms(try_cast(doc ->> '$.timestamp' AS BIGINT)) AT TIME ZONE 'UTC', NULL) AS epoch_time,
           list_transform(['open', 'high', 'low', 'close'], lambda name:
               if(json_exists(doc, '$.' || name || '_price'), NULL, try_cast(doc ->> ('$.' || name) AS DECIMAL(18, 6)))
           ) AS short
    FROM decoded_records
    WHERE reason IS NULL
)
SELECT partition_no, offset_no, coalesce(epoch_time, ts) AS ts, symbol,
       coalesce(if(no_price, short[4], NULL), price) AS price,
       if(json_exists(doc, '$.volume'), volume, coalesce(try_cast(doc ->> '$.size' AS BIGINT), 0)) AS volume,
       coalesce(short[1], open_price) AS open_price, coalesce(short[2], high_price) AS high_price,
       coalesce(short[3], low_price) AS low_price, coalesce(short[4], close_price) AS close_price,
       vwap, accumulated_volume, trade_count, event_type,
       CASE WHEN text_time IS NOT NULL THEN 'text' WHEN epoch_time IS NOT NULL THEN 'epoch' ELSE 'fallback' END
           AS time_source
FROM live

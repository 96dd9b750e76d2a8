-- uses: decoded_records
SELECT partition_no, offset_no, ts, symbol, price, volume,
       if(sent_at < TIMESTAMPTZ '2025-11-03 00:00:00+00', 1, 2) AS load_no
FROM decoded_records
WHERE reason IS NULL

-- uses: decoded_records
SELECT partition_no, offset_no, sent_at, msg_key, msg_value, reason FROM decoded_records WHERE reason IS NOT NULL

-- uses: decoded_records
SELECT * EXCLUDE (sent_at, msg_key, msg_value, reason, text_time, doc, no_price) FROM decoded_records
WHERE reason IS NULL

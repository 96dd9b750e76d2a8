-- uses: decoded_records
SELECT count(*) AS messages, count(*) - count(reason) AS stored, count(reason) AS errors,
       100 * stored / nullif(messages, 0) AS success_pct,
       1e6 * messages / nullif(epoch_us(max(sent_at)) - epoch_us(min(sent_at)), 0) AS messages_per_second
FROM decoded_records

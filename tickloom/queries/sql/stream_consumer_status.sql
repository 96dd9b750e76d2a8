-- uses: decoded_records
SELECT minute + INTERVAL 1 MINUTE AS report_at, (sum(count(sent_at)) OVER w)::BIGINT AS messages,
       (sum(count(sent_at) - count(reason)) OVER w)::BIGINT AS stored, (sum(count(reason)) OVER w)::BIGINT AS errors,
       count(*) FILTER (sent_at >= minute + INTERVAL 59 SECOND) = 0 AS waiting
FROM (
    SELECT unnest(generate_series(time_bucket(INTERVAL 1 MINUTE, min(sent_at)), max(sent_at),
                                  INTERVAL 1 MINUTE)) AS minute
    FROM topic_records
)
LEFT JOIN decoded_records ON time_bucket(INTERVAL 1 MINUTE, sent_at) = minute
GROUP BY minute
WINDOW w AS (ORDER BY minute)

-- uses: feed_messages, published_messages
WITH increments AS (
    SELECT unnest(generate_series(time_bucket(INTERVAL 30 SECOND, min(received_at)), max(received_at),
                                  INTERVAL 30 SECOND)) AS moment, 0 AS r, 0 AS p, 0 AS a
    FROM feed_frames
    UNION ALL SELECT received_at, 1, 0, 0 FROM feed_messages
    UNION ALL SELECT sent_at, 0, 1, 0 FROM published_messages
    UNION ALL SELECT min(sent_at), 0, 0, 1 FROM published_messages GROUP BY msg_key
)
SELECT report_at, (sum(sum(r)) OVER w)::BIGINT AS received, (sum(sum(p)) OVER w)::BIGINT AS published,
       (sum(sum(a)) OVER w)::BIGINT AS active_symbols
FROM (SELECT *, time_bucket(INTERVAL 30 SECOND, moment) + INTERVAL 30 SECOND AS report_at FROM increments)
GROUP BY report_at
WINDOW w AS (ORDER BY report_at)

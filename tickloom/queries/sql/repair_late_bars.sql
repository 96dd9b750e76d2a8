SELECT time_bucket(INTERVAL 10 SECOND, t.ts) AS ts, symbol, if(bool_and(late), 'insert', 'update') AS change_kind,
       count(*) FILTER (late) AS late_ticks,
       last(price ORDER BY t.ts, seq) FILTER (NOT late) AS old_price, last(price ORDER BY t.ts, seq) AS new_price,
       (sum(volume) FILTER (NOT late))::BIGINT AS old_volume, sum(volume)::BIGINT AS new_volume
FROM (SELECT *, ingested_at > ts + INTERVAL 1 HOUR AS late FROM stock_prices) t
GROUP BY 1, 2
HAVING bool_or(late)

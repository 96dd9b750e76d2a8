-- uses: quarter_minute_closes
SELECT ts, count(*) FILTER (move = 1) AS advancers, count(*) FILTER (move = -1) AS decliners,
       count(*) FILTER (move = 0) AS unchanged,
       sum(if(move = 1, volume, 0))::BIGINT AS up_volume, sum(if(move = -1, volume, 0))::BIGINT AS down_volume,
       (sum(sum(move)) OVER (ORDER BY ts))::BIGINT AS advance_decline_line
FROM (
    SELECT *, coalesce(sign(current_price - lag(current_price) OVER (PARTITION BY symbol ORDER BY ts)), 0) AS move
    FROM quarter_minute_closes
)
GROUP BY ts

WITH sized AS (
    SELECT (ts AT TIME ZONE 'America/New_York')::DATE AS trading_day, exchange_id, coalesce(trade_size, 0) AS shares,
           list_distinct(conditions) AS codes, sum(shares) OVER (PARTITION BY trading_day, exchange_id) AS venue_volume
    FROM (SELECT DISTINCT * FROM market_trades WHERE ts IS NOT NULL)
)
SELECT trading_day, exchange_id, condition_code, count(*) AS trades, sum(shares)::BIGINT AS volume,
       sum(shares) / nullif(max(venue_volume), 0) AS venue_share
FROM (SELECT *, unnest(if(len(codes) > 0, codes, [NULL])) AS condition_code FROM sized)
GROUP BY 1, 2, 3

-- uses: sized_trades, standing_quotes
SELECT (t.ts AT TIME ZONE 'America/New_York')::DATE AS trading_day, exchange_id, count(*) AS trades,
       sum(trade_size)::BIGINT AS volume,
       weighted_avg(10000 * (ask_price - bid_price)::DOUBLE / middle, trade_size) AS quoted_spread_bps,
       weighted_avg(20000 * abs(price - middle)::DOUBLE / middle, trade_size) AS effective_spread_bps,
       sum(if(price > bid_price AND price < ask_price, trade_size, 0)) / volume AS improved_share
FROM sized_trades t
ASOF JOIN (SELECT *, (bid_price::DECIMAL(30, 6) + ask_price) * 0.5 AS middle FROM standing_quotes) q
    ON q.symbol = t.symbol AND t.ts >= q.ts
WHERE epoch_us(t.ts) - epoch_us(q.ts) <= 60000000
GROUP BY 1, 2

-- uses: priced_ticks
SELECT seq, ts, symbol, trading_day, first(if(open_price > 0, open_price, price)) OVER w AS session_open,
       greatest(session_open, max(if(high_price > 0, high_price, price)) OVER w) AS running_high,
       least(session_open, min(if(low_price > 0, low_price, price)) OVER w) AS running_low,
       (sum(volume) OVER w)::BIGINT AS running_volume, (sum(trade_count) OVER w)::BIGINT AS running_trades
FROM priced_ticks
WINDOW w AS (PARTITION BY symbol, trading_day ORDER BY ts, seq)

-- uses: priced_ticks
SELECT *, (last_price - session_open)::DECIMAL(19, 6) AS price_change,
       100 * (last_price - session_open)::DOUBLE / session_open AS change_pct
FROM (
    SELECT symbol, trading_day, first(if(open_price > 0, open_price, price) ORDER BY ts, seq) AS session_open,
           last(price ORDER BY ts, seq) AS last_price
    FROM priced_ticks
    GROUP BY 1, 2
)

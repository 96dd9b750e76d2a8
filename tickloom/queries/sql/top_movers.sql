-- uses: session_change
SELECT trading_day, if(price_change > 0, 'gainer', 'loser') AS side,
       (row_number() OVER (PARTITION BY trading_day, price_change > 0
                           ORDER BY round(abs(change_pct), 11) DESC, symbol))::INTEGER AS place,
       symbol, session_open, last_price, change_pct
FROM session_change
WHERE price_change <> 0
QUALIFY place <= 5

-- uses: price_analytics
SELECT ts, symbol, current_price, pct_change_1min, pct_change_5min
FROM price_analytics
WHERE symbol = 'ZUVRA'
ORDER BY ts DESC

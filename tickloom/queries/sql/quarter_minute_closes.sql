-- uses: priced_ticks
SELECT time_bucket(INTERVAL 15 SECOND, t.ts) AS ts, symbol, last(price ORDER BY t.ts, seq) AS current_price,
       sum(volume) AS volume
FROM priced_ticks t
GROUP BY 1, 2

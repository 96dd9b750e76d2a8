-- uses: priced_ticks
SELECT DISTINCT ON (symbol) symbol, seq, ts, price, count(*) OVER w AS tick_count,
       (sum(volume) OVER w)::BIGINT AS volume
FROM priced_ticks
WINDOW w AS (PARTITION BY symbol)
ORDER BY ts DESC, seq DESC

-- uses: quarter_minute_closes
WITH RECURSIVE bars AS MATERIALIZED (
    SELECT *, row_number() OVER w AS n, (current_price - lag(current_price) OVER w)::DOUBLE AS move
    FROM quarter_minute_closes
    WINDOW w AS (PARTITION BY symbol ORDER BY ts)
), means AS (
    SELECT symbol, max(n) AS n, avg(greatest(move, 0)) AS gain, avg(greatest(-move, 0)) AS loss
    FROM bars WHERE n BETWEEN 2 AND 15 GROUP BY symbol HAVING count(*) = 14
    UNION ALL
    SELECT b.symbol, b.n, (13 * gain + greatest(move, 0)) / 14, (13 * loss + greatest(-move, 0)) / 14
    FROM means m JOIN bars b ON b.symbol = m.symbol AND b.n = m.n + 1
)
SELECT ts, symbol, current_price, 100 * gain / nullif(gain + loss, 0) AS rsi,
       CASE WHEN rsi - 70 > 1e-9 THEN 'overbought' WHEN 30 - rsi > 1e-9 THEN 'oversold' END AS zone
FROM bars LEFT JOIN means USING (symbol, n)

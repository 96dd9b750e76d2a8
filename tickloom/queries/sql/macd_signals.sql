-- uses: quarter_minute_closes
WITH RECURSIVE bars AS MATERIALIZED (
    SELECT ts, symbol, current_price, current_price::DOUBLE AS c,
           row_number() OVER (PARTITION BY symbol ORDER BY ts) AS n
    FROM quarter_minute_closes
), lines AS (
    SELECT symbol, n, c AS fast, c AS slow, 0::DOUBLE AS signal FROM bars WHERE n = 1
    UNION ALL
    SELECT symbol, n, f, s, signal + (f - s - signal) * 2 / 10
    FROM (SELECT b.symbol, b.n, fast + (c - fast) * 2 / 13 AS f, slow + (c - slow) * 2 / 27 AS s, signal
          FROM lines l JOIN bars b ON b.symbol = l.symbol AND b.n = l.n + 1)
)
SELECT ts, symbol, current_price, fast AS ema_fast, slow AS ema_slow, fast - slow AS macd, signal AS macd_signal,
       if(above <> lag(above) OVER (PARTITION BY symbol ORDER BY n), if(above, 'up', 'down'), NULL) AS crossover
FROM bars JOIN (SELECT *, fast - slow - signal > 1e-9 AS above FROM lines) USING (symbol, n)

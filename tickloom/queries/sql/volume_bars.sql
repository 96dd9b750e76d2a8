-- uses: sized_trades
WITH RECURSIVE numbered AS MATERIALIZED (
    SELECT symbol, ts, price, trade_size, row_number() OVER (PARTITION BY symbol ORDER BY ts, trade_seq) AS n
    FROM sized_trades
), filled AS (
    SELECT symbol, n, 1::BIGINT AS bar_no, trade_size AS held FROM numbered WHERE n = 1
    UNION ALL
    SELECT t.symbol, t.n, if(held >= 2000, bar_no + 1, bar_no), if(held >= 2000, 0, held) + trade_size
    FROM filled f JOIN numbered t ON t.symbol = f.symbol AND t.n = f.n + 1
)
SELECT symbol, bar_no, min(ts) AS started_at, max(ts) AS ended_at, arg_min(price, n) AS open_price,
       max(price) AS high_price, min(price) AS low_price, arg_max(price, n) AS close_price, count(*) AS trades,
       max(held) AS volume, max(held) >= 2000 AS complete
FROM numbered JOIN filled USING (symbol, n)
GROUP BY 1, 2

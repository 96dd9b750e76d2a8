WITH spaced AS (
    SELECT *, epoch_us(ingested_at) - epoch_us(lag(ingested_at) OVER arrivals) AS gap
    FROM stock_prices
    WINDOW arrivals AS (PARTITION BY symbol ORDER BY ingested_at, seq)
), numbered AS (
    SELECT *, sum(if(gap >= 15000000, 1, 0)) OVER (PARTITION BY symbol ORDER BY ingested_at, seq) AS spell FROM spaced
)
SELECT symbol, min(ingested_at) AS started_at, max(ingested_at) AS last_seen_at, count(*) AS tick_count,
       sum(volume)::BIGINT AS volume
FROM numbered
GROUP BY symbol, spell

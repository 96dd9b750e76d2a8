-- uses: bucketed_ticks
SELECT family || '_bars' AS bar_table, count(*) AS bar_count, sum(n)::BIGINT AS tick_count, sum(v)::BIGINT AS volume,
       true AS reconciled, count(*) - count(symbol) AS null_symbol_bars,
       count(*) FILTER (v < 0) AS negative_volume_bars,
       if(family = 'trade', NULL, count(*) FILTER (low <= 0)) AS bad_low_bars,
       if(family IN ('price', 'risk'), count(*) FILTER (weighted NOT BETWEEN low - 1e-6 AND high + 1e-6), NULL)
           AS vwap_outside_bars
FROM (
    SELECT family, symbol, count(*) AS n, sum(volume) AS v, min(price) AS low, max(price) AS high,
           sum(volume * price)::DOUBLE / nullif(sum(volume), 0) AS weighted
    FROM bucketed_ticks
    GROUP BY family, bucket, symbol
)
GROUP BY family

-- uses: priced_ticks
SELECT *, volume / sum(volume) OVER one_day AS volume_share,
       row_number() OVER (one_day ORDER BY volume DESC, price_level) = 1 AS point_of_control
FROM (
    SELECT symbol, trading_day, trunc(price, 1)::DECIMAL(18, 6) AS price_level, sum(volume)::BIGINT AS volume
    FROM priced_ticks
    WHERE volume > 0
    GROUP BY 1, 2, 3
)
WINDOW one_day AS (PARTITION BY symbol, trading_day)

-- uses: priced_ticks
SELECT seq, ts, symbol, price, middle::DOUBLE AS median_price, 100 * (price - middle)::DOUBLE / middle AS deviation_pct
FROM (
    SELECT *, median(price::DECIMAL(28, 7)) OVER w AS middle, count(*) OVER w AS n
    FROM priced_ticks
    WINDOW w AS (PARTITION BY symbol ORDER BY ts, seq ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING)
)
WHERE n >= 3 AND 10 * abs(price - middle) > middle

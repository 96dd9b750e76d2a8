-- uses: quarter_minute_closes
SELECT ts, symbol, current_price, mean - 2 * deviation AS lower_band, mean AS middle_band,
       mean + 2 * deviation AS upper_band, 400 * deviation / mean AS band_width_pct,
       CASE WHEN current_price - upper_band > 1e-9 THEN 'up' WHEN lower_band - current_price > 1e-9 THEN 'down' END
           AS breakout
FROM (
    SELECT *, avg(current_price) OVER recent AS mean, stddev_pop(current_price) OVER recent AS deviation
    FROM quarter_minute_closes
    WINDOW recent AS (PARTITION BY symbol ORDER BY ts ROWS 19 PRECEDING)
    QUALIFY count(*) OVER recent = 20
)

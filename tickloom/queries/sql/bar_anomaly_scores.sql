-- uses: priced_ticks
WITH bars AS (
    SELECT time_bucket(INTERVAL 15 SECOND, ts) AS ts, symbol,
           ln(1 + 10000 * (max(price) - min(price))::DOUBLE / avg(price)) AS log_range,
           ln(1 + greatest(sum(volume), 0)) AS log_volume
    FROM priced_ticks
    GROUP BY 1, 2
), centred AS (
    SELECT *, log_range - avg(log_range) OVER w AS x, log_volume - avg(log_volume) OVER w AS y,
           var_samp(log_range) OVER w + 0.001 AS vx, var_samp(log_volume) OVER w + 0.001 AS vy,
           covar_samp(log_range, log_volume) OVER w AS c
    FROM bars
    WINDOW w AS (PARTITION BY symbol)
    QUALIFY count(*) OVER w >= 20
)
SELECT ts, symbol, log_range, log_volume, x * x / vx + pow(y - x * c / vx, 2) / (vy - c * c / vx) AS score,
       score > 9.21 AS anomalous
FROM centred

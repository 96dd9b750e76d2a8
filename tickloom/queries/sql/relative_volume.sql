SELECT *, avg(volume) OVER earlier AS usual_volume, volume / avg(volume) OVER earlier AS volume_ratio
FROM (
    SELECT symbol, wall::DATE AS trading_day, (2 * hour(wall) + minute(wall) // 30)::INTEGER AS slot,
           sum(volume)::BIGINT AS volume
    FROM (SELECT *, ts AT TIME ZONE 'America/New_York' AS wall FROM stock_prices
          WHERE symbol IS NOT NULL AND volume > 0)
    GROUP BY 1, 2, 3
)
WINDOW earlier AS (PARTITION BY symbol, slot ORDER BY trading_day ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING)

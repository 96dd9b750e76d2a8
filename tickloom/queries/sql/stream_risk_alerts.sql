WITH bars AS (
    SELECT time_bucket(INTERVAL 20 SECOND, ts) AS bucket, symbol,
           100 * (max(price) - min(price))::DOUBLE / nullif(avg(price), 0) AS y
    FROM stock_prices
    WHERE ingested_at <= bucket + INTERVAL 30 SECOND
    GROUP BY 1, 2
)
SELECT bucket AS ts, symbol,
       CASE WHEN y - 1.5 * m > 1e-9 THEN 'HIGH_RISK' WHEN y - 1.2 * m > 1e-9 THEN 'ELEVATED_RISK' END AS risk_level,
       y AS volatility_pct_20sec
FROM (SELECT *, avg(y) OVER (PARTITION BY symbol ORDER BY bucket ROWS 4 PRECEDING) AS m FROM bars)
WHERE risk_level IS NOT NULL

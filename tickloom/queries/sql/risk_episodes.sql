-- uses: risk_analytics
WITH alerts AS (
    SELECT *, lag(ts) OVER (PARTITION BY symbol ORDER BY ts) IS DISTINCT FROM ts - INTERVAL 20 SECOND AS opens
    FROM risk_analytics
    WHERE risk_level IN ('HIGH_RISK', 'ELEVATED_RISK')
)
SELECT symbol, min(ts) AS started_at, max(ts) + INTERVAL 20 SECOND AS ended_at, count(*) AS bar_count,
       count(*) FILTER (risk_level = 'HIGH_RISK') AS high_risk_bars, max(volatility_pct_20sec) AS peak_volatility_pct,
       sum(volume_20sec)::BIGINT AS volume
FROM (SELECT *, sum(opens::INTEGER) OVER (PARTITION BY symbol ORDER BY ts) AS episode FROM alerts)
GROUP BY symbol, episode

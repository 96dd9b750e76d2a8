-- uses: clean_ticks
SELECT symbol, (ts AT TIME ZONE 'America/New_York')::DATE AS trading_day, sum(volume)::BIGINT AS stored_volume,
       max(accumulated_volume) AS reported_volume, 100 * (stored_volume / reported_volume) AS coverage_pct
FROM (SELECT DISTINCT * EXCLUDE (seq) FROM clean_ticks)
GROUP BY 1, 2
HAVING reported_volume > 0

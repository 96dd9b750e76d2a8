-- uses: throttled_trades
SELECT a.symbol, interval_ms, trades, kept_trades, volume, kept_volume,
       100 * (volume - kept_volume) / nullif(volume, 0) AS lost_volume_pct
FROM (
    SELECT symbol, count(*) AS trades, sum(coalesce(trade_size, 0))::BIGINT AS volume
    FROM (SELECT DISTINCT * FROM market_trades) GROUP BY 1
) a
JOIN (
    SELECT symbol, interval_ms, count(*) AS kept_trades, sum(coalesce(trade_size, 0))::BIGINT AS kept_volume
    FROM throttled_trades GROUP BY 1, 2
) k ON k.symbol IS NOT DISTINCT FROM a.symbol

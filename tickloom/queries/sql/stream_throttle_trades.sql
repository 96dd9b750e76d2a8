-- uses: throttled_trades
SELECT * EXCLUDE (interval_ms) FROM throttled_trades WHERE interval_ms = 1000

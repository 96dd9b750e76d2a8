-- uses: trade_analytics, price_analytics, risk_analytics, momentum_analytics
SELECT p.symbol, p.ts, p.current_price, pct_change_1min, pct_change_5min, cumulative_trades, trade_momentum,
       activity_level, risk_level, volatility_trend, trend_strength, volume_classification
FROM (SELECT DISTINCT ON (symbol) * FROM price_analytics ORDER BY ts DESC) p
JOIN (SELECT DISTINCT ON (symbol) * FROM trade_analytics ORDER BY ts DESC) t ON t.symbol IS NOT DISTINCT FROM p.symbol
JOIN (SELECT DISTINCT ON (symbol) * FROM risk_analytics ORDER BY ts DESC) r ON r.symbol IS NOT DISTINCT FROM p.symbol
JOIN (SELECT DISTINCT ON (symbol) * FROM momentum_analytics ORDER BY ts DESC) m
    ON m.symbol IS NOT DISTINCT FROM p.symbol

-- uses: momentum_analytics, trade_analytics, risk_analytics
SELECT m.ts, m.symbol, m.current_price, trend_strength, trade_momentum, risk_level,
       coalesce(trade_momentum IN ('ACCELERATING', 'GROWING') AND risk_level IN ('NORMAL_RISK', 'LOW_RISK'), false)
           AS confirmed
FROM momentum_analytics m
ASOF LEFT JOIN trade_analytics t ON t.symbol = m.symbol AND m.ts + INTERVAL 15 SECOND >= t.ts + INTERVAL 30 SECOND
ASOF LEFT JOIN risk_analytics r ON r.symbol = m.symbol AND m.ts + INTERVAL 15 SECOND >= r.ts + INTERVAL 20 SECOND
WHERE m.symbol IS NOT NULL AND trend_strength LIKE 'STRONG%'

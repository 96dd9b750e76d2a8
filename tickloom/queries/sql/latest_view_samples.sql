-- uses: trade_analytics, price_analytics, risk_analytics, momentum_analytics
(SELECT 'trade_analytics' AS view_name, ts, symbol, trades_30sec, cumulative_trades, trade_growth_pct, trade_momentum,
        activity_level
 FROM trade_analytics ORDER BY ts DESC, symbol NULLS LAST LIMIT 1)
UNION ALL BY NAME
(SELECT 'price_analytics' AS view_name, ts, symbol, current_price, pct_change_1min, pct_change_5min, price_vs_vwap_pct
 FROM price_analytics ORDER BY ts DESC, symbol NULLS LAST LIMIT 1)
UNION ALL BY NAME
(SELECT 'risk_analytics' AS view_name, ts, symbol, current_price, volatility_pct_20sec, risk_level, volatility_trend
 FROM risk_analytics ORDER BY ts DESC, symbol NULLS LAST LIMIT 1)
UNION ALL BY NAME
(SELECT 'momentum_analytics' AS view_name, ts, symbol, current_price, momentum_pct, trend_strength,
        volume_classification
 FROM momentum_analytics ORDER BY ts DESC, symbol NULLS LAST LIMIT 1)

-- uses: trade_analytics
SELECT symbol, trade_momentum, trade_growth_pct, activity_level FROM trade_analytics
WHERE trade_momentum = 'ACCELERATING'

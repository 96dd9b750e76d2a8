SELECT *, (ts AT TIME ZONE 'America/New_York')::DATE AS trading_day
FROM stock_prices
WHERE symbol IS NOT NULL AND price > 0

SELECT * EXCLUDE (ingested_at)
FROM stock_prices
WHERE lower(trim(symbol, ' ')) NOT IN ('', 'unknown') AND price > 0 AND volume >= 0 AND high_price >= low_price

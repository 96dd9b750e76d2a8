SELECT DISTINCT ON (ts, symbol, price, volume, open_price, high_price, low_price, close_price, vwap, accumulated_volume,
                    trade_count, event_type) *
FROM stock_prices
ORDER BY ingested_at, seq

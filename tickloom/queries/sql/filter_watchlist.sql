SELECT seq, ts, symbol, price, volume, trade_count
FROM stock_prices
WHERE event_type = 'aggregate' AND symbol IN (SELECT symbol FROM watchlists WHERE list_name = 'default')

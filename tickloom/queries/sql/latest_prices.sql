SELECT DISTINCT ON (symbol) symbol, seq, ts, price FROM stock_prices ORDER BY symbol, ts DESC, seq DESC

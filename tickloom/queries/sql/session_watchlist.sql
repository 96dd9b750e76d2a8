-- uses: tag_market_session
SELECT seq, t.ts, t.symbol, market_session, price, volume
FROM stock_prices t JOIN tag_market_session USING (seq)
WHERE EXISTS (FROM watchlists w WHERE w.list_name = market_session AND w.symbol = t.symbol)

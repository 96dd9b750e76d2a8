-- uses: tag_market_session
SELECT trading_day, market_session, count(*) AS tick_count, count(DISTINCT t.symbol) AS symbol_count,
       sum(t.volume)::BIGINT AS volume, sum(t.volume * price) AS turnover,
       sum(t.volume) / nullif(sum(sum(t.volume)) OVER (PARTITION BY trading_day), 0) AS volume_share
FROM stock_prices t JOIN tag_market_session USING (seq)
GROUP BY 1, 2

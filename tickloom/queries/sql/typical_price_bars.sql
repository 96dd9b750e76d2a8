-- uses: price_bars
SELECT ts, symbol, (sign(micros) * ((abs(micros) + 15000) // 30000) * 0.01)::DECIMAL(18, 2) AS typical_price, vwap_10sec
FROM (SELECT *, ((high_price::DECIMAL(28, 6) + low_price + current_price) * 1000000)::BIGINT AS micros FROM price_bars)

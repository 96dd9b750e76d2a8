SELECT seq, ts, symbol, wall::DATE AS trading_day,
       CASE WHEN isodow(wall) > 5 THEN 'weekend' WHEN hour(wall) < 9 THEN 'pre_market'
            WHEN hour(wall) < 16 THEN 'open' ELSE 'after_hours' END AS market_session
FROM (SELECT *, ts AT TIME ZONE 'America/New_York' AS wall FROM stock_prices)

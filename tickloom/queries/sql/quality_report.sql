SELECT (ts AT TIME ZONE 'UTC')::DATE AS tick_date, count(*) AS tick_count,
       count(*) FILTER (fails[1]) AS unknown_symbol, count(*) FILTER (fails[2]) AS bad_price,
       count(*) FILTER (fails[3]) AS negative_volume, count(*) FILTER (fails[4]) AS high_below_low,
       count(*) FILTER (list_bool_or(fails)) AS failed, tick_count - failed AS passed
FROM (
    SELECT ts, [lower(trim(coalesce(symbol, ''), ' ')) IN ('', 'unknown'), price <= 0, volume < 0,
           high_price < low_price] AS fails
    FROM stock_prices
)
GROUP BY 1

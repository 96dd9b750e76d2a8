SELECT *, time_bucket(to_seconds(width), ts) AS bucket
FROM (SELECT *, unnest(['trade', 'price', 'risk', 'momentum']) AS family, unnest([30, 10, 20, 15]) AS width
      FROM stock_prices)

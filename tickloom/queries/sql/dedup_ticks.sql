SELECT min(seq) AS seq, * EXCLUDE (seq, ingested_at), count(*) AS copies FROM stock_prices GROUP BY ALL

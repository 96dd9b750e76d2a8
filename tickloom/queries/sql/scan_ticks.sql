SELECT * EXCLUDE (ingested_at)
FROM stock_prices
WHERE ts >= TIMESTAMPTZ '2025-10-31 13:30:00+00' AND ts < TIMESTAMPTZ '2025-11-03 14:00:00+00'
  AND symbol IN ('ZUVRA', 'KELQO', 'JOXEL')

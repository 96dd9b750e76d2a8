-- uses: decode_ticks
SELECT *, (ts AT TIME ZONE 'UTC')::DATE AS tick_date FROM decode_ticks

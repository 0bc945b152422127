-- Arrival delay per raw file, over all landed rows.
SELECT source_file, count(*)::BIGINT AS lines,
       count(*) FILTER (WHERE epoch_us(loaded_at) - epoch_us(sold_at) > 48 * 3600000000)::BIGINT AS late_lines,
       max(epoch_us(loaded_at) - epoch_us(sold_at)) / 3.6e9 AS max_delay_hours,
       min(sold_at) AS first_sold_at, max(sold_at) AS last_sold_at, max(loaded_at) AS loaded_at
FROM receipt_lines
GROUP BY source_file

-- Lines, receipts and net revenue per normalised channel, current lines.
WITH cur AS (
  SELECT * FROM receipt_lines
  QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY loaded_at DESC) = 1
)
SELECT coalesce(nullif(lower(trim(channel)), ''), 'unknown') AS channel,
       count(*)::BIGINT AS lines, count(DISTINCT sale_id)::BIGINT AS receipts,
       sum(quantity * coalesce(unit_price, 0) - discount) AS net
FROM cur GROUP BY 1

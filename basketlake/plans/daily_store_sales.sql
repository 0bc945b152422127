-- Receipts, lines, customers and net revenue per store and UTC day.
WITH cur AS (
  SELECT * FROM receipt_lines
  QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY loaded_at DESC) = 1
)
SELECT store_id, (DATE '1970-01-01' + CAST(epoch_us(sold_at) // 86400000000 AS INTEGER)) AS day,
       count(DISTINCT sale_id)::BIGINT AS receipts, count(*)::BIGINT AS lines,
       count(DISTINCT customer_id)::BIGINT AS customers,
       sum(quantity * coalesce(unit_price, 0) - discount) AS net
FROM cur
GROUP BY ALL

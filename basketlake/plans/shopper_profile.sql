-- Purchase profile of every customer id in the current lines.
WITH cur AS (
  SELECT * FROM receipt_lines
  QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY loaded_at DESC) = 1
)
SELECT customer_id, count(DISTINCT sale_id)::BIGINT AS receipts, count(*)::BIGINT AS lines,
       count(DISTINCT product_id)::BIGINT AS products, count(DISTINCT store_id)::BIGINT AS stores,
       sum(quantity * coalesce(unit_price, 0) - discount) AS net,
       min(sold_at) AS first_sold_at, max(sold_at) AS last_sold_at
FROM cur WHERE customer_id IS NOT NULL
GROUP BY customer_id

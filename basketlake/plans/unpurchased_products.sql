-- Products the staff card (customer 1000000) never bought, with their line counts.
SELECT 1000000::BIGINT AS customer_id, p.product_id, count(*)::BIGINT AS lines
FROM receipt_lines p
WHERE NOT EXISTS (
  SELECT 1 FROM receipt_lines o
  WHERE o.customer_id = 1000000 AND o.product_id = p.product_id
)
GROUP BY p.product_id

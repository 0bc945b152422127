-- Top five best sellers the staff card (customer 1000000) never bought.
WITH popular AS (
  SELECT product_id, count(*)::BIGINT AS score
  FROM receipt_lines WHERE product_id IS NOT NULL GROUP BY product_id
), unowned AS (
  SELECT * FROM popular p WHERE NOT EXISTS (
    SELECT 1 FROM receipt_lines o WHERE o.customer_id = 1000000 AND o.product_id = p.product_id)
), ranked AS (
  SELECT 1000000::BIGINT AS customer_id, product_id AS recommended_product_id, score,
         row_number() OVER (ORDER BY score DESC, product_id)::INTEGER AS rank
  FROM unowned
)
SELECT * FROM ranked WHERE rank <= 5

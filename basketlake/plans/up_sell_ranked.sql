-- Top five unbought best sellers of every customer (a deliberate cross join,
-- fine at test scale only).
WITH shoppers AS (
  SELECT DISTINCT customer_id FROM receipt_lines WHERE customer_id IS NOT NULL
), popular AS (
  SELECT product_id, count(*)::BIGINT AS score
  FROM receipt_lines WHERE product_id IS NOT NULL GROUP BY product_id
), unowned AS (
  SELECT customer_id, product_id FROM shoppers CROSS JOIN popular
  EXCEPT
  SELECT customer_id, product_id FROM receipt_lines
), ranked AS (
  SELECT u.customer_id, u.product_id AS recommended_product_id, p.score,
         row_number() OVER (PARTITION BY u.customer_id ORDER BY p.score DESC, u.product_id)::INTEGER AS rank
  FROM unowned u JOIN popular p USING (product_id)
)
SELECT customer_id, recommended_product_id, score, rank FROM ranked WHERE rank <= 5

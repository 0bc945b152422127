-- Up-sell ranked by popularity in each shopper's home store (current record).
WITH home AS (
  SELECT customer_id, home_store_id FROM shoppers
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC) = 1
), popular AS (
  SELECT store_id, product_id, count(*) AS score
  FROM receipt_lines WHERE product_id IS NOT NULL GROUP BY store_id, product_id
), candidates AS (
  SELECT h.customer_id, h.home_store_id, p.product_id, p.score
  FROM home h JOIN popular p ON p.store_id = h.home_store_id
  WHERE NOT EXISTS (
    SELECT 1 FROM receipt_lines o WHERE o.customer_id = h.customer_id AND o.product_id = p.product_id)
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY score DESC, product_id) AS rank
  FROM candidates
)
SELECT customer_id, home_store_id, list(product_id ORDER BY rank) AS recommended_product_ids
FROM ranked WHERE rank <= 5 GROUP BY customer_id, home_store_id

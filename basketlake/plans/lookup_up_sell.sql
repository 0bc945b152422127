-- Stored up-sell list of the staff card (customer 1000000).
WITH shoppers AS (
  SELECT DISTINCT customer_id FROM receipt_lines WHERE customer_id IS NOT NULL
), popular AS (
  SELECT product_id, count(*) AS score
  FROM receipt_lines WHERE product_id IS NOT NULL GROUP BY product_id
), unowned AS (
  SELECT customer_id, product_id FROM shoppers CROSS JOIN popular
  EXCEPT
  SELECT customer_id, product_id FROM receipt_lines
), ranked AS (
  SELECT u.customer_id, u.product_id, row_number() OVER (
    PARTITION BY u.customer_id ORDER BY p.score DESC, u.product_id) AS rank
  FROM unowned u JOIN popular p USING (product_id)
)
SELECT customer_id, list(product_id ORDER BY rank) AS recommended_product_ids
FROM ranked WHERE rank <= 5 AND customer_id = 1000000 GROUP BY customer_id

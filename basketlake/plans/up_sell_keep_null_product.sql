-- Up-sell where the NULL product competes for a slot (after ids of equal score)
-- and is then dropped from the list.
WITH shoppers AS (
  SELECT DISTINCT customer_id FROM receipt_lines WHERE customer_id IS NOT NULL
), popular AS (
  SELECT product_id, count(*)::BIGINT AS score FROM receipt_lines GROUP BY product_id
), candidates AS (
  SELECT s.customer_id, p.product_id, p.score
  FROM shoppers s CROSS JOIN popular p
  WHERE p.product_id IS NULL OR NOT EXISTS (
    SELECT 1 FROM receipt_lines o
    WHERE o.customer_id = s.customer_id AND o.product_id = p.product_id)
), ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY customer_id ORDER BY score DESC, product_id ASC NULLS LAST) AS rank
  FROM candidates
)
SELECT customer_id, list(product_id ORDER BY rank) AS recommended_product_ids
FROM ranked
WHERE rank <= 5 AND product_id IS NOT NULL
GROUP BY customer_id

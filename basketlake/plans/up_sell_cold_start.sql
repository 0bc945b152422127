-- The five best-selling products overall.
WITH popular AS (
  SELECT product_id, count(*)::BIGINT AS score
  FROM receipt_lines WHERE product_id IS NOT NULL GROUP BY product_id
), ranked AS (
  SELECT product_id AS recommended_product_id, score,
         row_number() OVER (ORDER BY score DESC, product_id)::INTEGER AS rank
  FROM popular
)
SELECT * FROM ranked WHERE rank <= 5

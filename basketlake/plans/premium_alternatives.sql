WITH current_catalog AS (
  SELECT DISTINCT ON (product_id) * FROM product_catalog ORDER BY product_id, updated_at DESC
), popular AS (
  SELECT product_id, count(*)::BIGINT AS score FROM receipt_lines WHERE product_id IS NOT NULL GROUP BY product_id
), ranked AS (
  SELECT a.product_id, t.product_id AS recommended_product_id, p.score,
         row_number() OVER (PARTITION BY a.product_id ORDER BY p.score DESC, t.product_id)::INTEGER AS rank
  FROM current_catalog a
  JOIN current_catalog t ON a.category_id = t.category_id AND a.unit = t.unit AND t.list_price > a.list_price AND t.active
  JOIN popular p ON p.product_id = t.product_id
)
SELECT * FROM ranked WHERE rank <= 5

-- Ranked cross-sell rows with current names and the target's category.
WITH scored AS (
  SELECT a.product_id, b.product_id AS recommended_product_id, count(*) AS score
  FROM receipt_lines a
  JOIN receipt_lines b ON a.sale_id = b.sale_id AND a.product_id <> b.product_id
  GROUP BY a.product_id, b.product_id
), ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY product_id ORDER BY score DESC, recommended_product_id) AS rank
  FROM scored
), product AS (
  SELECT product_id, product_name, category_id FROM product_catalog
  QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY updated_at DESC) = 1
)
SELECT r.product_id, a.product_name, r.rank::INTEGER AS rank, r.recommended_product_id,
       t.product_name AS recommended_product_name, t.category_id AS recommended_category_id,
       r.score::BIGINT AS score
FROM ranked r
LEFT JOIN product a ON a.product_id = r.product_id
LEFT JOIN product t ON t.product_id = r.recommended_product_id
WHERE r.rank <= 5

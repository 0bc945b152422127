-- Top five partner categories by line pairs on shared receipts.
WITH product AS (
  SELECT product_id, category_id FROM product_catalog
  QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY updated_at DESC) = 1
), lines AS (
  SELECT l.sale_id, p.category_id
  FROM receipt_lines l JOIN product p USING (product_id)
  WHERE l.sale_id IS NOT NULL AND p.category_id IS NOT NULL
), scored AS (
  SELECT a.category_id, b.category_id AS recommended_category_id, count(*)::BIGINT AS score
  FROM lines a JOIN lines b ON a.sale_id = b.sale_id AND a.category_id <> b.category_id
  GROUP BY ALL
), ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY category_id ORDER BY score DESC, recommended_category_id)::INTEGER AS rank
  FROM scored
)
SELECT category_id, recommended_category_id, score, rank FROM ranked WHERE rank <= 5

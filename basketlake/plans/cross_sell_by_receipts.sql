-- Top five cross-sell targets scored by the number of shared receipts.
WITH items AS (
  SELECT DISTINCT sale_id, product_id FROM receipt_lines
  WHERE sale_id IS NOT NULL AND product_id IS NOT NULL
), scored AS (
  SELECT a.product_id, b.product_id AS recommended_product_id, count(*)::BIGINT AS score
  FROM items a JOIN items b ON a.sale_id = b.sale_id AND a.product_id <> b.product_id
  GROUP BY a.product_id, b.product_id
), ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY product_id ORDER BY score DESC, recommended_product_id)::INTEGER AS rank
  FROM scored
)
SELECT product_id, recommended_product_id, score, rank FROM ranked WHERE rank <= 5

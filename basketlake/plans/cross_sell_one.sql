-- Top five cross-sell targets of the carrier bag (product 100000).
WITH scored AS (
  SELECT a.product_id, b.product_id AS recommended_product_id, count(*)::BIGINT AS score
  FROM receipt_lines a
  JOIN receipt_lines b ON a.sale_id = b.sale_id AND a.product_id <> b.product_id
  WHERE a.product_id = 100000
  GROUP BY a.product_id, b.product_id
), ranked AS (
  SELECT *, row_number() OVER (ORDER BY score DESC, recommended_product_id)::INTEGER AS rank
  FROM scored
)
SELECT product_id, recommended_product_id, score, rank FROM ranked WHERE rank <= 5

-- Gold cross-sell lists: top five targets per product in rank order.
WITH scored AS (
  SELECT a.product_id, b.product_id AS recommended_product_id, count(*) AS score
  FROM receipt_lines a
  JOIN receipt_lines b ON a.sale_id = b.sale_id AND a.product_id <> b.product_id
  GROUP BY a.product_id, b.product_id
), ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY product_id ORDER BY score DESC, recommended_product_id) AS rank
  FROM scored
)
SELECT product_id, list(recommended_product_id ORDER BY rank) AS recommended_product_ids
FROM ranked WHERE rank <= 5 GROUP BY product_id

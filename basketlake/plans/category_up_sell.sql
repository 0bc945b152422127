WITH categories AS (
  SELECT product_id, category_id FROM (
    SELECT DISTINCT ON (product_id) * FROM product_catalog ORDER BY product_id, updated_at DESC
  ) WHERE category_id IS NOT NULL
), popular AS (
  SELECT product_id, category_id, count(*)::BIGINT AS score
  FROM receipt_lines JOIN categories USING (product_id) GROUP BY ALL
), owned AS (
  SELECT DISTINCT customer_id, product_id FROM receipt_lines WHERE customer_id IS NOT NULL AND product_id IS NOT NULL
), visited AS (
  SELECT DISTINCT customer_id, category_id FROM owned JOIN categories USING (product_id)
), ranked AS (
  SELECT v.customer_id, p.product_id AS recommended_product_id, p.category_id, p.score,
         row_number() OVER (PARTITION BY v.customer_id ORDER BY p.score DESC, p.product_id)::INTEGER AS rank
  FROM visited v JOIN popular p USING (category_id)
  ANTI JOIN owned o ON o.customer_id = v.customer_id AND o.product_id = p.product_id
)
SELECT * FROM ranked WHERE rank <= 5

-- One-row health report of the two gold list tables.
WITH scored AS (
  SELECT a.product_id, b.product_id AS recommended_product_id, count(*) AS score
  FROM receipt_lines a
  JOIN receipt_lines b ON a.sale_id = b.sale_id AND a.product_id <> b.product_id
  GROUP BY a.product_id, b.product_id
), ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY product_id ORDER BY score DESC, recommended_product_id) AS rank
  FROM scored
), cross_lists AS (
  SELECT product_id, list(recommended_product_id ORDER BY rank) AS ids
  FROM ranked WHERE rank <= 5 GROUP BY product_id
), shoppers AS (
  SELECT DISTINCT customer_id FROM receipt_lines WHERE customer_id IS NOT NULL
), popular AS (
  SELECT product_id, count(*) AS score
  FROM receipt_lines WHERE product_id IS NOT NULL GROUP BY product_id
), unowned AS (
  SELECT customer_id, product_id FROM shoppers CROSS JOIN popular
  EXCEPT
  SELECT customer_id, product_id FROM receipt_lines
), up_ranked AS (
  SELECT u.customer_id, u.product_id, row_number() OVER (
    PARTITION BY u.customer_id ORDER BY p.score DESC, u.product_id) AS rank
  FROM unowned u JOIN popular p USING (product_id)
), up AS (
  SELECT customer_id, list(product_id ORDER BY rank) AS ids
  FROM up_ranked WHERE rank <= 5 GROUP BY customer_id
), offered AS (
  SELECT unnest(ids) AS id FROM cross_lists UNION SELECT unnest(ids) FROM up
)
SELECT (SELECT count(DISTINCT product_id) FROM receipt_lines)::BIGINT AS products_sold,
       (SELECT count(*) FROM cross_lists)::BIGINT AS anchors_with_list,
       (SELECT count(DISTINCT customer_id) FROM receipt_lines)::BIGINT AS customers,
       (SELECT count(*) FROM up)::BIGINT AS customers_with_list,
       (SELECT avg(len(ids)) FROM cross_lists) AS mean_cross_sell_length,
       (SELECT count(DISTINCT id) FROM offered)::BIGINT AS recommended_products

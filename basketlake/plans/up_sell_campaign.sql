WITH holders AS (
  SELECT customer_id, marketing_opt_in, lower(trim(email, E' \t\r\n')) AS email FROM (
    SELECT DISTINCT ON (customer_id) * FROM shoppers ORDER BY customer_id, updated_at DESC
  )
), mailable AS (
  SELECT email, list(customer_id ORDER BY customer_id) AS customer_ids FROM holders
  WHERE email <> '' GROUP BY email
  HAVING count(*) FILTER (marketing_opt_in) > 0 AND count(*) FILTER (NOT marketing_opt_in) = 0
), active AS (
  SELECT product_id, product_name FROM (
    SELECT DISTINCT ON (product_id) * FROM product_catalog ORDER BY product_id, updated_at DESC
  ) WHERE active
), popular AS (
  SELECT product_id, product_name, count(*) AS score FROM receipt_lines JOIN active USING (product_id) GROUP BY ALL
), owned AS (
  SELECT DISTINCT email, product_id FROM holders JOIN receipt_lines USING (customer_id)
), ranked AS (
  SELECT m.email, m.customer_ids, p.*, row_number() OVER (PARTITION BY m.email ORDER BY p.score DESC, p.product_id) AS rank
  FROM mailable m CROSS JOIN popular p ANTI JOIN owned o ON o.email = m.email AND o.product_id = p.product_id
)
SELECT email, customer_ids, list(product_id ORDER BY rank), list(product_name ORDER BY rank)
FROM ranked WHERE rank <= 5 GROUP BY email, customer_ids

-- One row per receipt of the current lines.
WITH cur AS (
  SELECT * FROM receipt_lines
  QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY loaded_at DESC) = 1
)
SELECT sale_id, max(customer_id) AS customer_id, max(store_id) AS store_id,
       min(sold_at) AS sold_at, count(*)::BIGINT AS lines,
       count(DISTINCT product_id)::BIGINT AS products, sum(quantity) AS units,
       sum(quantity * coalesce(unit_price, 0)) AS gross, sum(discount) AS discount,
       sum(quantity * coalesce(unit_price, 0) - discount) AS net
FROM cur WHERE sale_id IS NOT NULL
GROUP BY sale_id

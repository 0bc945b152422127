-- Buyers and repeat buyers (two or more receipts) of every product, current lines.
WITH cur AS (
  SELECT * FROM receipt_lines
  QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY loaded_at DESC) = 1
), per_buyer AS (
  SELECT product_id, customer_id, count(DISTINCT sale_id) AS receipts
  FROM cur
  WHERE customer_id IS NOT NULL AND sale_id IS NOT NULL AND product_id IS NOT NULL
  GROUP BY ALL
)
SELECT product_id, count(*)::BIGINT AS buyers,
       count(*) FILTER (WHERE receipts >= 2)::BIGINT AS repeat_buyers,
       (count(*) FILTER (WHERE receipts >= 2))::DOUBLE / count(*) AS rate
FROM per_buyer GROUP BY product_id

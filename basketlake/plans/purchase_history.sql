-- Distinct products per customer with line counts and first/last sale time.
SELECT customer_id, product_id, count(*)::BIGINT AS lines,
       min(sold_at) AS first_sold_at, max(sold_at) AS last_sold_at
FROM receipt_lines
WHERE customer_id IS NOT NULL
GROUP BY customer_id, product_id

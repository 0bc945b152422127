WITH current_lines AS (
  SELECT DISTINCT ON (line_id) * FROM receipt_lines ORDER BY line_id, loaded_at DESC
), days AS (
  SELECT DISTINCT customer_id, product_id, (sold_at AT TIME ZONE 'UTC')::DATE AS day
  FROM current_lines WHERE customer_id IS NOT NULL AND product_id IS NOT NULL AND quantity > 0
)
SELECT customer_id, product_id, count(*) AS purchase_days, max(day) AS last_day,
       max(day) + ((max(day) - min(day)) + count(*) - 2)::INTEGER // (count(*) - 1)::INTEGER AS due_day
FROM days GROUP BY ALL HAVING count(*) >= 3

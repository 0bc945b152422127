WITH lines AS (
  SELECT * FROM receipt_lines QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY loaded_at DESC) = 1
), gaps AS (
  SELECT *, sold_at - lag(sold_at) OVER w <= INTERVAL 2 HOUR AS same
  FROM lines WHERE customer_id IS NOT NULL WINDOW w AS (PARTITION BY customer_id ORDER BY sold_at, line_id)
), numbered AS (
  SELECT *, sum(CASE WHEN same THEN 0 ELSE 1 END) OVER (PARTITION BY customer_id ORDER BY sold_at, line_id) AS trip FROM gaps
)
SELECT customer_id, min(sold_at) AS started_at, max(sold_at) AS ended_at, count(DISTINCT sale_id) AS receipts,
       list_sort(list(DISTINCT store_id)) AS store_ids, sum(quantity * coalesce(unit_price, 0) - discount) AS net
FROM numbered GROUP BY customer_id, trip

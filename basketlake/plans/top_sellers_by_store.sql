-- Five most sold products of every store over all rows.
WITH counts AS (
  SELECT store_id, product_id, count(*)::BIGINT AS lines
  FROM receipt_lines WHERE product_id IS NOT NULL GROUP BY ALL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY store_id ORDER BY lines DESC, product_id)::INTEGER AS rank
  FROM counts
)
SELECT store_id, rank, product_id, lines FROM ranked WHERE rank <= 5

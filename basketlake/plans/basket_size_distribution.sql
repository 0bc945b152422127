-- Receipts per size (current lines) and the ordered line pairs they contribute.
WITH cur AS (
  SELECT * FROM receipt_lines
  QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY loaded_at DESC) = 1
), sizes AS (
  SELECT sale_id, count(*) AS size FROM cur WHERE sale_id IS NOT NULL GROUP BY sale_id
)
SELECT size::BIGINT AS size, count(*)::BIGINT AS receipts, sum(size * (size - 1))::BIGINT AS pairs
FROM sizes GROUP BY size

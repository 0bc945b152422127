WITH train AS (
  SELECT * FROM receipt_lines WHERE sold_at < TIMESTAMPTZ '2026-05-01 00:00:00+00'
), baskets AS (
  SELECT DISTINCT sale_id, product_id FROM receipt_lines
  WHERE sold_at >= TIMESTAMPTZ '2026-05-01 00:00:00+00' AND sale_id IS NOT NULL AND product_id IS NOT NULL
), lists AS (
  SELECT a.product_id, t.product_id AS target
  FROM train a JOIN train t ON a.sale_id = t.sale_id AND a.product_id <> t.product_id
  GROUP BY a.product_id, t.product_id
  QUALIFY row_number() OVER (PARTITION BY a.product_id ORDER BY count(*) DESC, t.product_id) <= 5
), popular AS (
  SELECT product_id, count(*) AS score FROM train WHERE product_id IS NOT NULL GROUP BY ALL ORDER BY score DESC, product_id LIMIT 6
), others AS (
  SELECT a.product_id, p.product_id AS target
  FROM (SELECT DISTINCT product_id FROM baskets) a JOIN popular p ON a.product_id <> p.product_id
  QUALIFY row_number() OVER (PARTITION BY a.product_id ORDER BY p.score DESC, p.product_id) <= 5
), hits AS (
  SELECT l.product_id, count(*) AS hits
  FROM lists l JOIN baskets a ON a.product_id = l.product_id JOIN baskets t ON t.sale_id = a.sale_id AND t.product_id = l.target
  GROUP BY ALL
), baseline AS (
  SELECT l.product_id, count(*) AS hits
  FROM others l JOIN baskets a ON a.product_id = l.product_id JOIN baskets t ON t.sale_id = a.sale_id AND t.product_id = l.target
  GROUP BY ALL
)
SELECT b.product_id, b.baskets, coalesce(h.hits, 0) AS hits, coalesce(o.hits, 0) AS baseline_hits
FROM (SELECT product_id, count(*) AS baskets FROM baskets GROUP BY ALL) b
LEFT JOIN hits h USING (product_id) LEFT JOIN baseline o USING (product_id)

-- Support, confidence and lift of ordered product pairs on at least five receipts.
WITH items AS (
  SELECT DISTINCT sale_id, product_id FROM receipt_lines
  WHERE sale_id IS NOT NULL AND product_id IS NOT NULL
), n AS (SELECT count(DISTINCT sale_id)::DOUBLE AS n FROM items),
r AS (SELECT product_id, count(*) AS r FROM items GROUP BY product_id),
pairs AS (
  SELECT a.product_id, b.product_id AS recommended_product_id, count(*)::BIGINT AS receipts
  FROM items a JOIN items b ON a.sale_id = b.sale_id AND a.product_id <> b.product_id
  GROUP BY ALL HAVING count(*) >= 5
)
SELECT p.product_id, p.recommended_product_id, p.receipts,
       p.receipts / n.n AS support,
       p.receipts / ra.r AS confidence,
       (p.receipts / ra.r) / (rt.r / n.n) AS lift
FROM pairs p, n
JOIN r ra ON ra.product_id = p.product_id
JOIN r rt ON rt.product_id = p.recommended_product_id

-- Line pairs on one receipt whose first line is the carrier bag (product 100000).
SELECT a.sale_id, a.product_id, b.product_id AS recommended_product_id
FROM receipt_lines a
JOIN receipt_lines b ON a.sale_id = b.sale_id
WHERE a.product_id = 100000 AND b.product_id IS NOT NULL AND b.product_id <> 100000

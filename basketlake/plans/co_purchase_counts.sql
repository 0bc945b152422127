-- Line pairs of every ordered pair of distinct products sharing a receipt.
SELECT a.product_id, b.product_id AS recommended_product_id, count(*)::BIGINT AS score
FROM receipt_lines a
JOIN receipt_lines b ON a.sale_id = b.sale_id AND a.product_id <> b.product_id
GROUP BY a.product_id, b.product_id

-- Lines whose product, customer or store id is missing from its master table.
SELECT 'product' AS kind, count(*)::BIGINT AS lines, count(DISTINCT product_id)::BIGINT AS ids
FROM receipt_lines
WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM product_catalog)
UNION ALL
SELECT 'customer', count(*)::BIGINT, count(DISTINCT customer_id)::BIGINT
FROM receipt_lines
WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM shoppers)
UNION ALL
SELECT 'store', count(*)::BIGINT, count(DISTINCT store_id)::BIGINT
FROM receipt_lines
WHERE store_id IS NOT NULL AND store_id NOT IN (SELECT store_id FROM stores)

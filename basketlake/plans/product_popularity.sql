-- Lines, receipts and customers per product; NULL product is its own row.
SELECT product_id, count(*)::BIGINT AS lines,
       count(DISTINCT sale_id)::BIGINT AS receipts,
       count(DISTINCT customer_id)::BIGINT AS customers
FROM receipt_lines
GROUP BY product_id

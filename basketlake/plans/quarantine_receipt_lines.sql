-- First failing validation rule of every landed line (NULL when clean).
SELECT line_id, loaded_at,
       CASE WHEN sale_id IS NULL THEN 'no_sale'
            WHEN product_id IS NULL THEN 'no_product'
            WHEN product_id NOT IN (SELECT product_id FROM product_catalog) THEN 'unknown_product'
            WHEN unit_price IS NULL THEN 'no_price'
       END AS reason
FROM receipt_lines

-- Current version of every product: greatest updated_at per product_id.
SELECT * FROM product_catalog
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY updated_at DESC) = 1

WITH lines AS (
  SELECT * FROM receipt_lines QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY loaded_at DESC) = 1
), versions AS (
  SELECT DISTINCT product_id, updated_at, list_price FROM product_catalog
)
SELECT l.line_id, l.product_id, l.sold_at, l.unit_price, v.list_price, v.updated_at AS valid_from
FROM lines l ASOF LEFT JOIN versions v ON l.product_id = v.product_id AND l.sold_at >= v.updated_at

-- Lines and net revenue of every category subtree, plus a total row (category_id NULL).
WITH RECURSIVE walk(category_id, cursor, chain, status) AS (
  SELECT category_id, parent_id, [category_id], CASE WHEN parent_id IS NULL THEN 'done' END
  FROM category_tree
  UNION ALL
  SELECT w.category_id, p.parent_id,
         CASE WHEN p.category_id IS NULL OR list_contains(w.chain, p.category_id) THEN w.chain
              ELSE list_prepend(p.category_id, w.chain) END,
         CASE WHEN p.category_id IS NULL OR list_contains(w.chain, p.category_id) THEN 'broken'
              WHEN p.parent_id IS NULL THEN 'done' END
  FROM walk w LEFT JOIN category_tree p ON p.category_id = w.cursor
  WHERE w.status IS NULL
), up AS (
  SELECT category_id, unnest(chain) AS ancestor_id FROM walk WHERE status = 'done'
), cur AS (
  SELECT * FROM receipt_lines
  QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY loaded_at DESC) = 1
), product AS (
  SELECT product_id, category_id FROM product_catalog
  QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY updated_at DESC) = 1
)
SELECT up.ancestor_id AS category_id, count(*)::BIGINT AS lines,
       sum(l.quantity * coalesce(l.unit_price, 0) - l.discount) AS net
FROM cur l JOIN product p USING (product_id) JOIN up ON up.category_id = p.category_id
GROUP BY up.ancestor_id
UNION ALL
SELECT NULL, count(*)::BIGINT, sum(quantity * coalesce(unit_price, 0) - discount) FROM cur

-- Walk each category up its parent chain; broken on a missing parent or a cycle.
WITH RECURSIVE walk(category_id, cursor, names, chain, status) AS (
  SELECT category_id, parent_id, [trim(category_name)], [category_id],
         CASE WHEN parent_id IS NULL THEN 'done' END
  FROM category_tree
  UNION ALL
  SELECT w.category_id,
         p.parent_id,
         CASE WHEN p.category_id IS NULL OR list_contains(w.chain, p.category_id) THEN w.names
              ELSE list_prepend(trim(p.category_name), w.names) END,
         CASE WHEN p.category_id IS NULL OR list_contains(w.chain, p.category_id) THEN w.chain
              ELSE list_prepend(p.category_id, w.chain) END,
         CASE WHEN p.category_id IS NULL OR list_contains(w.chain, p.category_id) THEN 'broken'
              WHEN p.parent_id IS NULL THEN 'done' END
  FROM walk w LEFT JOIN category_tree p ON p.category_id = w.cursor
  WHERE w.status IS NULL
)
SELECT category_id,
       CASE WHEN status = 'broken' THEN NULL ELSE chain[1] END AS root_id,
       CASE WHEN status = 'broken' THEN NULL ELSE len(chain) END::INTEGER AS depth,
       CASE WHEN status = 'broken' THEN NULL ELSE array_to_string(names, ' > ') END AS path,
       status = 'broken' AS broken
FROM walk
WHERE status IS NOT NULL

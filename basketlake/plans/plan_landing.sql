-- Landing decision of every listed entry: the first rule that refuses it, else 'land'.
WITH entries AS (SELECT DISTINCT * FROM inbound_files),
shared AS (
  SELECT file_name FROM entries GROUP BY file_name HAVING count(DISTINCT folder) >= 2
), tagged AS (
  SELECT e.*, CASE WHEN starts_with(file_name, 'vendas_') THEN 'receipt_lines'
                   WHEN starts_with(file_name, 'produtos_') THEN 'product_catalog'
                   WHEN starts_with(file_name, 'categorias_produtos_') THEN 'category_tree'
                   WHEN starts_with(file_name, 'clientes_') THEN 'shoppers' END AS dataset
  FROM entries e
)
SELECT entry_id, file_name, dataset,
       CASE WHEN NOT ends_with(file_name, '.csv') THEN 'not_csv'
            WHEN dataset IS NULL THEN 'unknown_dataset'
            WHEN size_bytes IS NULL THEN 'no_size'
            WHEN size_bytes = 0 THEN 'empty'
            WHEN file_name IN (SELECT file_name FROM shared) THEN 'duplicate_name'
            ELSE 'land' END AS decision
FROM tagged

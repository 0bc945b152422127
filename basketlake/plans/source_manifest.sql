-- One manifest row per listed entry, tagged with the dataset of its name prefix.
SELECT DISTINCT entry_id, folder || file_name AS path, file_name,
       CASE WHEN starts_with(file_name, 'vendas') THEN 'receipt_lines'
            WHEN starts_with(file_name, 'produtos') THEN 'product_catalog'
            WHEN starts_with(file_name, 'categorias_produtos') THEN 'category_tree'
            WHEN starts_with(file_name, 'clientes') THEN 'shoppers' END AS dataset,
       size_bytes, modified_at
FROM inbound_files

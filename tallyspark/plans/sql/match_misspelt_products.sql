SELECT sale_id, n.product_id, product_name_ref AS catalogue_name, similarity
FROM manual m LEFT JOIN matched_names n ON m.product_name = n.name
WHERE m.product_id IS NULL

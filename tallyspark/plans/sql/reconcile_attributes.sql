SELECT c.transaction_id,
    coalesce({title(d.product_name_ref)}, c.product_name) AS product_name,
    coalesce({title(d.category_ref)}, c.category) AS category,
    coalesce({title(d.product_name_ref)} IS NOT NULL
        AND {title(d.product_name_ref)} IS DISTINCT FROM c.product_name, false) AS name_changed,
    coalesce({title(d.category_ref)} IS NOT NULL
        AND {title(d.category_ref)} IS DISTINCT FROM c.category, false) AS category_changed
FROM curated c LEFT JOIN dim d USING (product_id)

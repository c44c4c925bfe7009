SELECT transaction_id, product_id, product_name, category, matched FROM enriched

SELECT transaction_id, product_id, price,
    CASE WHEN price IS NULL THEN 'missing' ELSE 'non_positive' END AS price_issue
FROM curated WHERE price IS NULL OR price <= 0

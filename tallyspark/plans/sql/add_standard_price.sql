SELECT c.transaction_id, c.price, d.standard_price,
    c.price - d.standard_price AS price_gap
FROM curated c LEFT JOIN dim d USING (product_id)

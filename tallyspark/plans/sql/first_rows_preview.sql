SELECT source, CAST(position AS INTEGER) AS position, record_no, transaction_id, customer_id,
    customer_name, product_id, price, product_name, category, purchase_location, city,
    transaction_date, quantity, payment_method, discount, payment_status,
    '****@****.***' AS email_masked, '**********' AS phone_masked
FROM (SELECT *, row_number() OVER (PARTITION BY source ORDER BY record_no) AS position FROM stacked)
WHERE position <= 3

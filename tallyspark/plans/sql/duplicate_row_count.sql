SELECT source, count(*) AS rows, count(*) - count(DISTINCT (transaction_id, customer_id, customer_name, product_id, price, product_name, category, purchase_location, city, transaction_date, quantity, payment_method, discount, payment_status, email, phone)) AS duplicate_rows
FROM stacked GROUP BY source

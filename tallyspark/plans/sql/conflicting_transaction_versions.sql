, sets AS (
    SELECT transaction_id, customer_id, customer_name, product_id, price, product_name, category,
           purchase_location, city, transaction_date, quantity, payment_method, discount,
           payment_status, email, phone, source, min(record_no) AS first_no, count(*) AS n
    FROM stacked WHERE transaction_id IS NOT NULL
    GROUP BY ALL
),
per_id AS (
    SELECT transaction_id,
        sum(n) AS records,
        count(DISTINCT (customer_id, customer_name, product_id, price, product_name, category,
            purchase_location, city, transaction_date, quantity, payment_method, discount,
            payment_status, email, phone)) AS versions,
        count(DISTINCT source) AS sources,
        arg_min(source, (source, first_no)) AS kept_source,
        arg_min(first_no, (source, first_no)) AS kept_record_no,
        list_filter([
            CASE WHEN count(DISTINCT {'v': customer_id}) > 1 THEN 'customer_id' END,
            CASE WHEN count(DISTINCT {'v': customer_name}) > 1 THEN 'customer_name' END,
            CASE WHEN count(DISTINCT {'v': product_id}) > 1 THEN 'product_id' END,
            CASE WHEN count(DISTINCT {'v': price}) > 1 THEN 'price' END,
            CASE WHEN count(DISTINCT {'v': product_name}) > 1 THEN 'product_name' END,
            CASE WHEN count(DISTINCT {'v': category}) > 1 THEN 'category' END,
            CASE WHEN count(DISTINCT {'v': purchase_location}) > 1 THEN 'purchase_location' END,
            CASE WHEN count(DISTINCT {'v': city}) > 1 THEN 'city' END,
            CASE WHEN count(DISTINCT {'v': transaction_date}) > 1 THEN 'transaction_date' END,
            CASE WHEN count(DISTINCT {'v': quantity}) > 1 THEN 'quantity' END,
            CASE WHEN count(DISTINCT {'v': payment_method}) > 1 THEN 'payment_method' END,
            CASE WHEN count(DISTINCT {'v': discount}) > 1 THEN 'discount' END,
            CASE WHEN count(DISTINCT {'v': payment_status}) > 1 THEN 'payment_status' END,
            CASE WHEN count(DISTINCT {'v': email}) > 1 THEN 'email' END,
            CASE WHEN count(DISTINCT {'v': phone}) > 1 THEN 'phone' END
        ], lambda x: x IS NOT NULL) AS differing_columns
    FROM sets GROUP BY transaction_id
)
SELECT transaction_id, records, versions, CAST(sources AS INTEGER) AS sources, differing_columns,
       kept_source, kept_record_no
FROM per_id WHERE versions > 1

SELECT source, column_name, missing_count, round_even(CAST(missing_count AS DOUBLE) / n * 100 * 100, 0) / 100 AS missing_pct FROM (
    SELECT source, 'transaction_id' AS column_name, count(*) - count(transaction_id) AS missing_count, count(*) AS n FROM stacked GROUP BY source
    UNION ALL SELECT source, 'customer_id' AS column_name, count(*) - count(customer_id) AS missing_count, count(*) AS n FROM stacked GROUP BY source
    UNION ALL SELECT source, 'customer_name' AS column_name, count(*) - count(customer_name) AS missing_count, count(*) AS n FROM stacked GROUP BY source
    UNION ALL SELECT source, 'product_id' AS column_name, count(*) - count(product_id) AS missing_count, count(*) AS n FROM stacked GROUP BY source
    UNION ALL SELECT source, 'price' AS column_name, count(*) - count(price) AS missing_count, count(*) AS n FROM stacked GROUP BY source
    UNION ALL SELECT source, 'product_name' AS column_name, count(*) - count(product_name) AS missing_count, count(*) AS n FROM stacked GROUP BY source
    UNION ALL SELECT source, 'category' AS column_name, count(*) - count(category) AS missing_count, count(*) AS n FROM stacked GROUP BY source
    UNION ALL SELECT source, 'purchase_location' AS column_name, count(*) - count(purchase_location) AS missing_count, count(*) AS n FROM stacked GROUP BY source
    UNION ALL SELECT source, 'city' AS column_name, count(*) - count(city) AS missing_count, count(*) AS n FROM stacked GROUP BY source
    UNION ALL SELECT source, 'transaction_date' AS column_name, count(*) - count(transaction_date) AS missing_count, count(*) AS n FROM stacked GROUP BY source
    UNION ALL SELECT source, 'quantity' AS column_name, count(*) - count(quantity) AS missing_count, count(*) AS n FROM stacked GROUP BY source
    UNION ALL SELECT source, 'payment_method' AS column_name, count(*) - count(payment_method) AS missing_count, count(*) AS n FROM stacked GROUP BY source
    UNION ALL SELECT source, 'discount' AS column_name, count(*) - count(discount) AS missing_count, count(*) AS n FROM stacked GROUP BY source
    UNION ALL SELECT source, 'payment_status' AS column_name, count(*) - count(payment_status) AS missing_count, count(*) AS n FROM stacked GROUP BY source
    UNION ALL SELECT source, 'email' AS column_name, count(*) - count(email) AS missing_count, count(*) AS n FROM stacked GROUP BY source
    UNION ALL SELECT source, 'phone' AS column_name, count(*) - count(phone) AS missing_count, count(*) AS n FROM stacked GROUP BY source) WHERE missing_count > 0

-- Curation of the two transaction feeds, step by step, in DuckDB SQL.
-- Each common table expression is one stage; queries select from the stage
-- they describe.  Views retail_feed1, retail_feed2, product_details and
-- city_regions hold the raw tables, manual_sales the sales written down by hand.
WITH
feed1 AS (
    SELECT 'retail_data1' AS source, record_no, * EXCLUDE (record_no) FROM retail_feed1
),
feed2 AS (
    SELECT 'retail_data2' AS source, record_no, * EXCLUDE (record_no) FROM retail_feed2
),
unioned AS (
    SELECT * FROM feed1 UNION ALL BY NAME SELECT * FROM feed2
),
stacked AS (
    SELECT
        source,
        CAST(record_no AS BIGINT) AS record_no,
        CAST(transaction_id AS BIGINT) AS transaction_id,
        CAST(customer_id AS BIGINT) AS customer_id,
        CASE WHEN customer_name IN ({tokens}) THEN NULL ELSE customer_name END AS customer_name,
        CAST(product_id AS BIGINT) AS product_id,
        CASE WHEN isnan(price) THEN NULL ELSE price END AS price,
        CASE WHEN product_name IN ({tokens}) THEN NULL ELSE product_name END AS product_name,
        CASE WHEN category IN ({tokens}) THEN NULL ELSE category END AS category,
        CASE WHEN purchase_location IN ({tokens}) THEN NULL ELSE purchase_location END AS purchase_location,
        CASE WHEN city IN ({tokens}) THEN NULL ELSE city END AS city,
        CASE WHEN transaction_date IN ({tokens}) THEN NULL ELSE transaction_date END AS transaction_date,
        CASE WHEN isnan(quantity) THEN NULL ELSE quantity END AS quantity,
        CASE WHEN payment_method IN ({tokens}) THEN NULL ELSE payment_method END AS payment_method,
        CASE WHEN isnan(discount) THEN NULL ELSE discount END AS discount,
        CASE WHEN payment_status IN ({tokens}) THEN NULL ELSE payment_status END AS payment_status,
        CASE WHEN email IN ({tokens}) THEN NULL ELSE email END AS email,
        CASE WHEN phone IN ({tokens}) THEN NULL ELSE phone END AS phone
    FROM unioned
),
catalogue AS (
    SELECT
        CAST(product_id AS BIGINT) AS product_id,
        CASE WHEN product_name IN ({tokens}) THEN NULL ELSE product_name END AS product_name,
        CASE WHEN category IN ({tokens}) THEN NULL ELSE category END AS category,
        CASE WHEN isnan(price) THEN NULL ELSE price END AS price,
        row_number() OVER () AS stored_order
    FROM product_details
),
dim AS (
    SELECT product_id, product_name AS product_name_ref, category AS category_ref,
           price AS standard_price
    FROM catalogue
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY stored_order DESC) = 1
),
exact_ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY source, transaction_id, customer_id, customer_name, product_id, price,
            product_name, category, purchase_location, city, transaction_date, quantity,
            payment_method, discount, payment_status, email, phone
        ORDER BY record_no) AS copy_no
    FROM stacked
),
kept AS (
    SELECT * FROM stacked
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY source, record_no) = 1
),
keyed AS (
    SELECT * FROM kept
    WHERE transaction_id IS NOT NULL AND customer_id IS NOT NULL AND product_id IS NOT NULL
),
priced AS (
    SELECT k.*, d.product_name_ref, d.category_ref, d.standard_price,
           d.product_id IS NOT NULL AS matched,
           k.price IS NULL AS price_was_missing,
           coalesce(k.price, d.standard_price) AS filled_price
    FROM keyed k LEFT JOIN dim d USING (product_id)
),
filled AS (
    SELECT * REPLACE (filled_price AS price,
                      coalesce(discount, 0.0) AS discount,
                      coalesce(quantity, 1.0) AS quantity)
    FROM priced
),
standardized AS (
    SELECT * REPLACE (
        {title(product_name)} AS product_name,
        {title(category)} AS category,
        lower({title(purchase_location)}) AS purchase_location,
        {title(city)} AS city,
        {title(payment_method)} AS payment_method,
        {title(payment_status)} AS payment_status)
    FROM filled
),
dated AS (
    SELECT * REPLACE ({parse_date(transaction_date)} AS transaction_date),
           transaction_date AS transaction_date_text
    FROM standardized
),
valid_dates AS (
    SELECT * FROM dated WHERE transaction_date IS NOT NULL
),
positive AS (
    SELECT * FROM valid_dates WHERE quantity > 0
),
enriched AS (
    SELECT * REPLACE (
        coalesce(product_name, {title(product_name_ref)}) AS product_name,
        coalesce(category, {title(category_ref)}) AS category)
    FROM positive
),
curated AS (
    SELECT transaction_id, customer_id, customer_name, product_id, price, product_name,
           category, purchase_location, city, transaction_date, quantity, payment_method,
           discount, payment_status, source,
           '****@****.***' AS email_masked, '**********' AS phone_masked,
           CAST(round_even(price * quantity * (1 - discount) * 100, 0) / 100 AS DECIMAL(18, 2)) AS revenue,
           strftime(transaction_date, '%Y-%m') AS year_month,
           CAST(year(transaction_date) AS INTEGER) AS year,
           CAST(month(transaction_date) AS INTEGER) AS month,
           strftime(transaction_date, '%b') AS month_name,
           'Q' || CAST(quarter(transaction_date) AS VARCHAR) AS quarter
    FROM enriched
),
manual AS (
    SELECT sale_id, sold_on, customer_id, product_id,
        CASE WHEN customer_name IN ({tokens}) THEN NULL ELSE customer_name END AS customer_name,
        CASE WHEN email IN ({tokens}) THEN NULL ELSE email END AS email,
        CASE WHEN phone IN ({tokens}) THEN NULL ELSE phone END AS phone,
        CASE WHEN product_name IN ({tokens}) THEN NULL ELSE product_name END AS product_name,
        CASE WHEN isnan(price) THEN NULL ELSE price END AS price,
        CASE WHEN isnan(quantity) THEN NULL ELSE quantity END AS quantity
    FROM manual_sales
),
-- every pair of a written and a catalogue name, compared by groups of three characters
written_names AS (
    SELECT DISTINCT product_name AS name FROM manual WHERE product_id IS NULL
    UNION SELECT product_name_ref FROM dim
),
name_keys AS (
    SELECT name, ' ' || array_to_string(regexp_extract_all(lower(name), '[\p{L}\p{Nd}]+'), ' ') || ' ' AS key
    FROM written_names WHERE regexp_matches(name, '[\p{L}\p{Nd}]')
),
name_groups AS (
    SELECT name, list_distinct(list_transform(range(1, length(key) - 1), lambda i: substr(key, i, 3))) AS groups
    FROM name_keys
),
similarities AS (
    SELECT w.name, d.product_id, d.product_name_ref,
        len(list_intersect(w.groups, c.groups)) AS common,
        len(w.groups) + len(c.groups) AS both_sizes
    FROM name_groups w CROSS JOIN name_groups c JOIN dim d ON d.product_name_ref = c.name
    WHERE w.name IN (SELECT product_name FROM manual WHERE product_id IS NULL)
),
matched_names AS (
    SELECT name, product_id, product_name_ref, common / (both_sizes - common) AS similarity
    FROM similarities WHERE common / (both_sizes - common) >= 0.4
    QUALIFY row_number() OVER (PARTITION BY name ORDER BY similarity DESC, product_id) = 1
),
comparable AS (
    SELECT 'feeds' AS source, transaction_id AS id, customer_id, price, quantity,
        CAST(transaction_date AS DATE) AS day, product_id
    FROM curated
    UNION ALL
    SELECT 'manual_sales', sale_id, customer_id, price, quantity, sold_on, product_id FROM manual
),
resent AS (
    SELECT a.source AS first_source, a.id AS first_id, b.source AS second_source, b.id AS second_id,
        CAST(b.day - a.day AS INTEGER) AS days_apart
    FROM comparable a JOIN comparable b
        ON a.customer_id = b.customer_id AND a.price = b.price AND a.quantity = b.quantity
        AND (a.source, a.id) < (b.source, b.id) AND abs(b.day - a.day) <= 3
        AND coalesce(a.product_id = b.product_id, TRUE)
    WHERE a.customer_id <> 10000000001
)

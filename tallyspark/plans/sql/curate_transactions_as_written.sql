, literal_text AS (
    SELECT * REPLACE (
        {title(coalesce(product_name, 'nan'))} AS product_name,
        {title(coalesce(category, 'nan'))} AS category,
        lower({title(coalesce(purchase_location, 'nan'))}) AS purchase_location,
        {title(coalesce(city, 'nan'))} AS city,
        {title(coalesce(payment_method, 'nan'))} AS payment_method,
        {title(coalesce(payment_status, 'nan'))} AS payment_status)
    FROM filled
),
literal_dated AS (
    SELECT * REPLACE ({parse_day_month_year(transaction_date)} AS transaction_date)
    FROM literal_text
),
literal_kept AS (
    SELECT * FROM literal_dated WHERE transaction_date IS NOT NULL AND quantity > 0
),
literal_fanned AS (
    SELECT k.* FROM literal_kept k LEFT JOIN catalogue c USING (product_id)
)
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
FROM literal_fanned

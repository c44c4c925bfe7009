, completed AS (
    SELECT m.sale_id, m.customer_id, m.sold_on, coalesce(m.product_id, n.product_id) AS product_id,
        m.price, coalesce(m.quantity, 1) AS quantity,
        m.sale_id IN (SELECT second_id FROM resent WHERE first_source = 'feeds' AND second_source = 'manual_sales')
            AS recorded
    FROM manual m LEFT JOIN matched_names n ON m.product_name = n.name
),
checked AS (
    SELECT c.* REPLACE (coalesce(c.price, d.standard_price) AS price),
        CASE WHEN recorded THEN 'already_recorded'
            WHEN customer_id IS NULL OR product_id IS NULL THEN 'missing_key'
            WHEN sold_on IS NULL THEN 'invalid_date'
            WHEN quantity > 0 THEN 'booked'
            ELSE 'invalid_quantity' END AS status
    FROM completed c LEFT JOIN dim d USING (product_id)
)
SELECT sale_id, status, product_id, price,
    CASE WHEN status = 'booked'
        THEN CAST(round_even(price * quantity * 100, 0) / 100 AS DECIMAL(18, 2)) END AS revenue
FROM checked

, kpi AS (
    SELECT
        CAST(coalesce(sum(revenue), 0) AS DECIMAL(28,2)) AS total_revenue,
        count(*) AS total_orders,
        count(revenue) AS rev_rows,
        coalesce(CAST(trunc(sum(CAST(quantity AS DECIMAL(28,6)))) AS BIGINT), 0) AS total_units,
        sum(CAST(discount AS DECIMAL(28,10))) AS disc,
        sum(CASE WHEN price IS NOT NULL THEN CAST(price * quantity * discount AS DECIMAL(30,10)) END) AS disc_value,
        CAST(coalesce(sum(CASE WHEN purchase_location = 'online' THEN revenue END), 0) AS DECIMAL(28,2)) AS online_revenue,
        CAST(coalesce(sum(CASE WHEN purchase_location = 'offline' THEN revenue END), 0) AS DECIMAL(28,2)) AS offline_revenue
    FROM curated
),
top AS (
    SELECT product_name AS top_product,
           CAST(coalesce(sum(revenue), 0) AS DECIMAL(28,2)) AS top_product_revenue
    FROM curated WHERE product_name IS NOT NULL
    GROUP BY product_name
    ORDER BY top_product_revenue DESC, product_name
    LIMIT 1
),
measures AS (
    SELECT k.total_revenue, k.total_orders, k.total_units,
        CASE WHEN k.rev_rows > 0 THEN round_even(CAST(k.total_revenue AS DOUBLE) / k.rev_rows * 100, 0) / 100 END
            AS average_order_value,
        CASE WHEN k.total_orders > 0 THEN round_even(CAST(k.disc AS DOUBLE) / k.total_orders * 10000, 0) / 10000 END
            AS average_discount_rate,
        coalesce(round_even(CAST(k.disc_value AS DOUBLE) * 100, 0) / 100, 0.0) AS total_discount_value,
        k.online_revenue, k.offline_revenue,
        CASE WHEN k.total_revenue <> 0 THEN round_even(CAST(k.online_revenue AS DOUBLE) / CAST(k.total_revenue AS DOUBLE) * 100 * 100, 0) / 100 END
            AS online_revenue_pct,
        CASE WHEN k.total_revenue <> 0 THEN round_even(CAST(k.offline_revenue AS DOUBLE) / CAST(k.total_revenue AS DOUBLE) * 100 * 100, 0) / 100 END
            AS offline_revenue_pct,
        t.top_product, t.top_product_revenue
    FROM kpi k LEFT JOIN top t ON true
)
SELECT m.total_revenue, m.total_orders,
    (SELECT count(DISTINCT customer_id) FROM curated) AS total_customers,
    m.average_order_value
FROM measures m

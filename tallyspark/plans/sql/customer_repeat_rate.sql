, per_customer AS (
    SELECT year_month, customer_id, count(*) AS orders, sum(revenue) AS revenue
    FROM curated WHERE customer_id <> 10000000001
    GROUP BY year_month, customer_id
),
per_month AS (
    SELECT year_month,
        count(*) AS customers,
        count(*) FILTER (WHERE orders > 1) AS repeat_customers,
        CAST(coalesce(sum(revenue), 0) AS DECIMAL(28,2)) AS revenue,
        CAST(coalesce(sum(revenue) FILTER (WHERE orders > 1), 0) AS DECIMAL(28,2)) AS repeat_revenue
    FROM per_customer GROUP BY year_month
)
SELECT year_month, customers, repeat_customers,
    CASE WHEN customers <> 0 THEN round_even(CAST(repeat_customers AS DOUBLE) / customers * 100 * 100, 0) / 100 END AS repeat_customer_pct,
    revenue, repeat_revenue,
    CASE WHEN revenue <> 0 THEN round_even(CAST(repeat_revenue AS DOUBLE) / CAST(revenue AS DOUBLE) * 100 * 100, 0) / 100 END AS repeat_revenue_pct
FROM per_month

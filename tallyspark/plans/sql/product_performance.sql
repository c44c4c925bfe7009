SELECT CAST(row_number() OVER (ORDER BY g.revenue DESC, g.product_id) AS INTEGER) AS rank,
    g.product_id, {title(d.product_name_ref)} AS product_name, g.revenue, g.orders, g.units_sold,
    CASE WHEN t.total <> 0 THEN round_even(CAST(g.revenue AS DOUBLE) / CAST(t.total AS DOUBLE) * 100 * 100, 0) / 100 END AS revenue_pct
FROM (SELECT product_id,
    CAST(coalesce(sum(revenue), 0) AS DECIMAL(28,2)) AS revenue,
    count(*) AS orders,
    CAST(sum(CAST(quantity AS DECIMAL(28,6))) AS DOUBLE) AS units_sold
FROM curated GROUP BY product_id) g
LEFT JOIN dim d USING (product_id)
CROSS JOIN (SELECT sum(revenue) AS total FROM curated) t
ORDER BY g.revenue DESC, g.product_id
LIMIT 10

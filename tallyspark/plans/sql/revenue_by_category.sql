SELECT *, CASE WHEN sum(revenue) OVER () <> 0 THEN round_even(CAST(revenue AS DOUBLE) / CAST(sum(revenue) OVER () AS DOUBLE) * 100 * 100, 0) / 100 END AS revenue_pct FROM (SELECT category,
    CAST(coalesce(sum(revenue), 0) AS DECIMAL(28,2)) AS revenue,
    count(*) AS orders,
    CAST(sum(CAST(quantity AS DECIMAL(28,6))) AS DOUBLE) AS units_sold
FROM curated GROUP BY category)

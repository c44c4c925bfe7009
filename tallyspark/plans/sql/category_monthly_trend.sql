SELECT *, CASE WHEN sum(revenue) OVER (PARTITION BY year_month) <> 0 THEN round_even(CAST(revenue AS DOUBLE) / CAST(sum(revenue) OVER (PARTITION BY year_month) AS DOUBLE) * 100 * 100, 0) / 100 END AS month_share_pct FROM (SELECT year_month, category,
    CAST(coalesce(sum(revenue), 0) AS DECIMAL(28,2)) AS revenue,
    count(*) AS orders
FROM curated GROUP BY year_month, category)

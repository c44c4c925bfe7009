SELECT CAST(coalesce(sum(revenue), 0) AS DECIMAL(28,2)) AS total_revenue,
    min(revenue) AS min_revenue, max(revenue) AS max_revenue,
    CAST(sum(revenue) AS DOUBLE) / count(revenue) AS mean_revenue,
    count(revenue) AS revenue_rows
FROM curated

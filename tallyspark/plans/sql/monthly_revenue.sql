SELECT year_month,
    CAST(coalesce(sum(revenue), 0) AS DECIMAL(28,2)) AS revenue,
    count(*) AS orders
FROM curated GROUP BY year_month

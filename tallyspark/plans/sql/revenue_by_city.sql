SELECT city,
    CAST(coalesce(sum(revenue), 0) AS DECIMAL(28,2)) AS revenue,
    count(*) AS orders,
    CAST(sum(CAST(quantity AS DECIMAL(28,6))) AS DOUBLE) AS units_sold
FROM curated GROUP BY city

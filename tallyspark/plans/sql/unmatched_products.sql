SELECT product_id, count(*) AS orders,
    CAST(sum(CAST(quantity AS DECIMAL(28,6))) AS DOUBLE) AS units_sold,
    CAST(coalesce(sum(revenue), 0) AS DECIMAL(28,2)) AS revenue
FROM curated
WHERE product_id NOT IN (SELECT product_id FROM catalogue)
GROUP BY product_id

SELECT *, CASE WHEN sum(revenue) OVER (PARTITION BY city) <> 0 THEN round_even(CAST(revenue AS DOUBLE) / CAST(sum(revenue) OVER (PARTITION BY city) AS DOUBLE) * 100 * 100, 0) / 100 END AS city_share_pct FROM (SELECT city, category,
    CAST(coalesce(sum(revenue), 0) AS DECIMAL(28,2)) AS revenue,
    count(*) AS orders
FROM curated GROUP BY city, category)

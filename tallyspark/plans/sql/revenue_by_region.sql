SELECT *, CASE WHEN sum(revenue) OVER () <> 0 THEN round_even(CAST(revenue AS DOUBLE) / CAST(sum(revenue) OVER () AS DOUBLE) * 100 * 100, 0) / 100 END AS revenue_pct FROM (
    SELECT r.region, CAST(coalesce(sum(c.revenue), 0) AS DECIMAL(28,2)) AS revenue, count(*) AS orders
    FROM curated c LEFT JOIN (SELECT {title(city)} AS city, region FROM city_regions) r USING (city)
    GROUP BY r.region)

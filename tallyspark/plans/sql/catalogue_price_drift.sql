, charged AS (
    SELECT product_id, year_month, count(*) AS priced_orders,
           CAST(sum(CAST(price AS DECIMAL(28,6))) AS DOUBLE) / count(*) AS mean
    FROM curated WHERE price > 0
    GROUP BY product_id, year_month
)
SELECT c.product_id, c.year_month, c.priced_orders,
    round_even(c.mean * 100, 0) / 100 AS mean_price,
    d.standard_price AS list_price,
    CASE WHEN d.standard_price > 0
         THEN round_even((c.mean - d.standard_price) / d.standard_price * 100 * 100, 0) / 100 END AS gap_pct
FROM charged c LEFT JOIN dim d USING (product_id)

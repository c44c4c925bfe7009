, offered AS (
    SELECT category, product_id, discount AS x, ln(quantity) AS y
    FROM curated WHERE discount >= 0 AND discount < 1
),
centred AS (
    SELECT category, product_id,
        x - avg(x) OVER same AS x, y - avg(y) OVER same AS y,
        min(x) OVER same < max(x) OVER same AS varied
    FROM offered WINDOW same AS (PARTITION BY category, product_id)
),
sums AS (
    SELECT category, count(*) AS orders, count(DISTINCT product_id) AS products,
        sum(x * y) FILTER (varied) AS xy, sum(x * x) FILTER (varied) AS xx
    FROM centred GROUP BY category
),
errors AS (
    SELECT s.category, any_value(orders) AS orders, any_value(products) AS products,
        any_value(xy / xx) AS effect, any_value(xx) AS xx,
        sum((y - CASE WHEN varied THEN xy / xx * x ELSE 0 END) ** 2) AS rest
    FROM sums s JOIN centred c ON s.category IS NOT DISTINCT FROM c.category
    GROUP BY s.category
)
SELECT category, orders, products,
    CASE WHEN abs(effect) < 1e-9 THEN 0 ELSE effect END AS effect,
    CASE WHEN xx IS NOT NULL AND orders - products - 1 >= 1
        THEN CASE WHEN sqrt(rest / ((orders - products - 1) * xx)) < 1e-9 THEN 0
            ELSE sqrt(rest / ((orders - products - 1) * xx)) END END AS std_error
FROM errors

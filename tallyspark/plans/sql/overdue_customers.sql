, days AS (
    SELECT DISTINCT customer_id, CAST(transaction_date AS DATE) AS day FROM curated WHERE customer_id <> 10000000001
),
gaps AS (
    SELECT customer_id, day, day - lag(day) OVER (PARTITION BY customer_id ORDER BY day) AS gap FROM days
)
SELECT customer_id, max(day) AS last_purchase, CAST(max(gap) AS INTEGER) AS longest_gap,
    CAST((SELECT max(day) FROM days) - max(day) AS INTEGER) AS days_away
FROM gaps GROUP BY customer_id
HAVING (SELECT max(day) FROM days) - max(day) > max(gap)

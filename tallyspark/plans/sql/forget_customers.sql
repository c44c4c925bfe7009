, addresses AS (
    SELECT lower({strip(email)}) AS address FROM erasure_requests WHERE email LIKE '%@%'
),
forgotten AS (
    SELECT customer_id FROM erasure_requests
    UNION SELECT customer_id FROM stacked WHERE lower({strip(email)}) IN (SELECT address FROM addresses)
)
SELECT * EXCLUDE (named) REPLACE (
    CASE WHEN named THEN NULL ELSE customer_id END AS customer_id,
    CASE WHEN named THEN NULL ELSE customer_name END AS customer_name)
FROM (
    SELECT *, customer_id <> 10000000001
        AND customer_id IN (SELECT customer_id FROM forgotten WHERE customer_id IS NOT NULL) AS named
    FROM curated
)

, cells AS (
    UNPIVOT (
        SELECT transaction_id, customer_id::VARCHAR AS customer_id, customer_name, product_id::VARCHAR AS product_id,
               price::VARCHAR AS price, product_name, category, purchase_location, city,
               quantity::VARCHAR AS quantity, payment_method, discount::VARCHAR AS discount, payment_status
        FROM curated
    ) ON COLUMNS(* EXCLUDE transaction_id) INTO NAME col VALUE val
), counts AS (
    SELECT a.col AS determinant, b.col AS dependent, a.val AS given, b.val AS value, count(*) AS n
    FROM cells a JOIN cells b ON a.transaction_id = b.transaction_id AND a.col <> b.col
    GROUP BY ALL
), taken AS (
    SELECT *, max(n) OVER (PARTITION BY determinant, dependent, given) AS kept
    FROM counts
    QUALIFY sum(n) OVER (PARTITION BY determinant, dependent, given) > 1
), checked AS (
    SELECT determinant, dependent, sum(n) AS rows_checked FROM taken GROUP BY ALL
), keeping AS (
    SELECT determinant, dependent, sum(kept) AS kept
    FROM (SELECT DISTINCT determinant, dependent, given, kept FROM taken) GROUP BY ALL
), common AS (
    SELECT determinant, dependent, max(n) AS commonest
    FROM (SELECT determinant, dependent, value, sum(n) AS n FROM taken GROUP BY ALL) GROUP BY ALL
)
SELECT determinant, dependent, rows_checked::BIGINT AS rows_checked,
       (rows_checked - kept)::BIGINT AS rows_breaking, kept / rows_checked AS confidence
FROM checked JOIN keeping USING (determinant, dependent) JOIN common USING (determinant, dependent)
WHERE kept >= 0.95 * rows_checked AND commonest < 0.95 * rows_checked

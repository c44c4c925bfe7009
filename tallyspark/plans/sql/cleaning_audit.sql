, first_copies AS (
    SELECT * FROM exact_ranked WHERE copy_no = 1
),
labelled AS (
    SELECT e.source, e.record_no, e.transaction_id,
        CASE
            WHEN e.copy_no > 1 THEN 'drop_exact_duplicates'
            WHEN k.record_no IS NULL THEN 'keep_first_by_transaction'
            WHEN e.transaction_id IS NULL OR e.customer_id IS NULL OR e.product_id IS NULL THEN 'drop_missing_keys'
            WHEN {parse_date(e.transaction_date)} IS NULL THEN 'drop_invalid_dates'
            WHEN coalesce(e.quantity, 1.0) <= 0 THEN 'filter_positive_quantity'
        END AS rejected_by,
        e.price IS NULL AS price_null, e.discount IS NULL AS discount_null,
        e.quantity IS NULL AS quantity_null
    FROM exact_ranked e
    LEFT JOIN kept k ON k.source = e.source AND k.record_no = e.record_no
),
c AS (
    SELECT count(*) AS rows,
        count(*) FILTER (WHERE rejected_by = 'drop_exact_duplicates') AS r1,
        count(*) FILTER (WHERE rejected_by = 'keep_first_by_transaction') AS r2,
        count(*) FILTER (WHERE rejected_by = 'drop_missing_keys') AS r3,
        count(*) FILTER (WHERE rejected_by = 'drop_invalid_dates') AS r8,
        count(*) FILTER (WHERE rejected_by = 'filter_positive_quantity') AS r9,
        count(*) FILTER (WHERE (rejected_by IS NULL OR rejected_by IN ('drop_invalid_dates', 'filter_positive_quantity')) AND price_null) AS f4,
        count(*) FILTER (WHERE (rejected_by IS NULL OR rejected_by IN ('drop_invalid_dates', 'filter_positive_quantity')) AND discount_null) AS f5,
        count(*) FILTER (WHERE (rejected_by IS NULL OR rejected_by IN ('drop_invalid_dates', 'filter_positive_quantity')) AND quantity_null) AS f6
    FROM labelled
)
SELECT 1 AS position, 'drop_exact_duplicates' AS step, rows AS rows_in, rows - r1 AS rows_out, r1 AS affected FROM c
UNION ALL SELECT 2, 'keep_first_by_transaction', rows - r1, rows - r1 - r2, r2 FROM c
UNION ALL SELECT 3, 'drop_missing_keys', rows - r1 - r2, rows - r1 - r2 - r3, r3 FROM c
UNION ALL SELECT 4, 'fill_price', rows - r1 - r2 - r3, rows - r1 - r2 - r3, f4 FROM c
UNION ALL SELECT 5, 'fill_discount', rows - r1 - r2 - r3, rows - r1 - r2 - r3, f5 FROM c
UNION ALL SELECT 6, 'fill_quantity', rows - r1 - r2 - r3, rows - r1 - r2 - r3, f6 FROM c
UNION ALL SELECT 7, 'parse_dates', rows - r1 - r2 - r3, rows - r1 - r2 - r3, r8 FROM c
UNION ALL SELECT 8, 'drop_invalid_dates', rows - r1 - r2 - r3, rows - r1 - r2 - r3 - r8, r8 FROM c
UNION ALL SELECT 9, 'filter_positive_quantity', rows - r1 - r2 - r3 - r8, rows - r1 - r2 - r3 - r8 - r9, r9 FROM c

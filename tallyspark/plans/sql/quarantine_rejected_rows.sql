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
)
SELECT source, record_no, transaction_id, rejected_by FROM labelled WHERE rejected_by IS NOT NULL

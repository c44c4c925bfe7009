, runs AS (
    SELECT 'retail_data1' AS source, feed1_first_record AS first, feed1_last_record AS last, exported_at FROM export_runs
    UNION ALL
    SELECT 'retail_data2', feed2_first_record, feed2_last_record, exported_at FROM export_runs
),
exported AS (
    SELECT s.source, s.record_no, any_value(s.transaction_id) AS transaction_id,
        any_value({title(s.payment_status)}) AS status, min(r.exported_at) AS exported_at
    FROM stacked s LEFT JOIN runs r ON r.source = s.source AND s.record_no BETWEEN r.first AND r.last
    GROUP BY s.source, s.record_no
),
latest AS (
    SELECT transaction_id, status FROM exported WHERE status <> ''
    QUALIFY row_number() OVER (
        PARTITION BY transaction_id ORDER BY exported_at DESC NULLS FIRST, source DESC, record_no DESC) = 1
),
settled AS (
    SELECT year_month, revenue, coalesce(status, '') AS status FROM curated LEFT JOIN latest USING (transaction_id)
)
SELECT year_month,
    CAST(coalesce(sum(revenue), 0) AS DECIMAL(28,2)) AS revenue,
    CAST(coalesce(sum(revenue) FILTER (status = 'Paid'), 0) AS DECIMAL(28,2)) AS paid,
    CAST(coalesce(sum(revenue) FILTER (status = 'Pending'), 0) AS DECIMAL(28,2)) AS pending,
    CAST(coalesce(sum(revenue) FILTER (status = 'Failed'), 0) AS DECIMAL(28,2)) AS failed,
    CAST(coalesce(sum(revenue) FILTER (status = 'Refunded'), 0) AS DECIMAL(28,2)) AS refunded,
    CAST(coalesce(sum(revenue) FILTER (status NOT IN ('Paid', 'Pending', 'Failed', 'Refunded')), 0) AS DECIMAL(28,2)) AS other
FROM settled GROUP BY year_month

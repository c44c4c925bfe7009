SELECT column_name, value, count(*) AS rows FROM (
    SELECT 'category' AS column_name, category AS value FROM curated
    UNION ALL SELECT 'purchase_location', purchase_location FROM curated
    UNION ALL SELECT 'payment_method', payment_method FROM curated
    UNION ALL SELECT 'city', city FROM curated)
GROUP BY column_name, value

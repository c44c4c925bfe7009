SELECT source AS table_name, 'transaction_id' AS key_column, count(*) AS rows,
    count(*) - count(DISTINCT {'k': transaction_id}) AS duplicate_keys FROM stacked GROUP BY source
UNION ALL SELECT 'stacked', 'transaction_id', count(*), count(*) - count(DISTINCT {'k': transaction_id}) FROM stacked
UNION ALL SELECT 'product_dim', 'product_id', count(*), count(*) - count(DISTINCT {'k': product_id}) FROM catalogue

WITH keys (table_name, id) AS (
    SELECT 'companies', company_id FROM companies
    UNION ALL SELECT 'users', user_id FROM users
    UNION ALL SELECT 'gift_batches', batch_id FROM gift_batches
    UNION ALL SELECT 'gifts', gift_id FROM gifts
    UNION ALL SELECT 'products', product_id FROM products
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY table_name, id) AS copies FROM keys
)
SELECT table_name, count(copies) AS row_count, count(copies) - count(id) AS null_keys,
    count(DISTINCT id) AS distinct_keys, count(DISTINCT id) FILTER (copies > 1) AS repeated_keys,
    count(id) - distinct_keys AS surplus_rows, row_count = distinct_keys AS is_unique
FROM unnest(['companies', 'users', 'gift_batches', 'gifts', 'products']) AS names (table_name)
LEFT JOIN counted USING (table_name)
GROUP BY table_name

WITH links (foreign_key, id, is_known) AS (
    SELECT 'gifts.batch_id', batch_id, batch_id IN (SELECT batch_id FROM gift_batches) FROM gifts
    UNION ALL
    SELECT 'gifts.product_id', product_id, product_id IN (SELECT product_id FROM products)
    FROM gifts
    UNION ALL
    SELECT 'gift_batches.sender_user_id', sender_user_id,
        sender_user_id IN (SELECT user_id FROM users)
    FROM gift_batches
    UNION ALL
    SELECT 'users.company_id', company_id, company_id IN (SELECT company_id FROM companies)
    FROM users
)
SELECT names.foreign_key, count(links.foreign_key) AS child_rows,
    child_rows - count(id) AS null_rows, count(id) FILTER (NOT is_known) AS orphan_rows,
    count(DISTINCT id) FILTER (NOT is_known) AS missing_keys
FROM unnest(['gifts.batch_id', 'gifts.product_id', 'gift_batches.sender_user_id',
    'users.company_id']) AS names (foreign_key)
LEFT JOIN links ON links.foreign_key = names.foreign_key
GROUP BY names.foreign_key

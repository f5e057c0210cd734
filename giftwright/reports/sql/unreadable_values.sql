WITH cells AS (
    SELECT 'companies' AS table_name, company_id AS row_key, column_name, raw_text
    FROM companies UNPIVOT (raw_text FOR column_name IN (employee_count, created_at))
    UNION ALL
    SELECT 'users', user_id, column_name, raw_text
    FROM users UNPIVOT (raw_text FOR column_name IN (created_at))
    UNION ALL
    SELECT 'gift_batches', batch_id, column_name, raw_text
    FROM gift_batches
    UNPIVOT (raw_text FOR column_name IN (created_at, scheduled_send_at, is_international))
    UNION ALL
    SELECT 'products', product_id, column_name, raw_text
    FROM products UNPIVOT (raw_text FOR column_name IN (price_cents, is_swag))
    UNION ALL
    SELECT 'gifts', gift_id, column_name, raw_text
    FROM gifts UNPIVOT (raw_text FOR column_name IN (
        sent_at, opened_at, accepted_at, shipped_at, delivered_at, final_amount_cents, was_swapped))
)
SELECT table_name, row_key, column_name,
    CASE WHEN suffix(column_name, '_at') THEN 'time'
        WHEN regexp_matches(column_name, '^(is|was)_') THEN 'flag'
        ELSE 'integer' END AS expected_form,
    raw_text, count(*) AS copies
FROM cells
WHERE CASE expected_form
    WHEN 'time' THEN READ_TIME(raw_text) IS NULL
    WHEN 'flag' THEN READ_FLAG(raw_text) IS NULL
    ELSE READ_INTEGER(raw_text) IS NULL END
GROUP BY ALL

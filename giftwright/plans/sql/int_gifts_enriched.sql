WITH sends AS (
    SELECT batch.*, person.user_created_at, account.*
    FROM stg_gift_batches batch
    LEFT JOIN stg_users person ON person.user_id = batch.sender_user_id
    LEFT JOIN stg_companies account ON account.company_id = person.company_id
)
SELECT gift.* EXCLUDE (was_sent),
    sender_user_id, batch_created_at, scheduled_send_at,
    scheduled_send_at IS NOT NULL AS was_scheduled, gift_type, is_international, user_created_at,
    company_id, company_name, industry, plan_type, employee_count, company_created_at,
    product.* EXCLUDE (product_id)
FROM counted_gifts gift
LEFT JOIN sends ON sends.batch_id = gift.batch_id
LEFT JOIN stg_products product ON product.product_id = gift.product_id

SELECT sender_user_id, count(*) AS batch_count, min(batch_created_at) AS first_active_at
FROM stg_gift_batches
GROUP BY ALL

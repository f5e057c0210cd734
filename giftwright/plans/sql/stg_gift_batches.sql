SELECT batch_id, sender_user_id, READ_TIME(created_at) AS batch_created_at,
    READ_TIME(scheduled_send_at) AS scheduled_send_at, lower(gift_type) AS gift_type,
    READ_FLAG(is_international) AS is_international
FROM gift_batches

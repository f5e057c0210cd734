SELECT batch_id, scheduled_send_at, scheduled_send_at IS NOT NULL AS was_scheduled
FROM stg_gift_batches

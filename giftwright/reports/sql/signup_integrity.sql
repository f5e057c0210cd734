SELECT user_id, user_created_at, coalesce(sender.batch_count, 0) AS batch_count, first_active_at,
    CASE WHEN sender.batch_count IS NULL THEN 'no_batch'
        WHEN user_created_at > first_active_at THEN 'created_after_first_batch'
        WHEN user_created_at <= first_active_at THEN 'ok'
        ELSE 'unknown' END AS status,
    CASE WHEN user_created_at > first_active_at
        THEN date_sub('day', first_active_at, user_created_at) END AS days_late
FROM stg_users
LEFT JOIN sender_first_activity sender ON sender_user_id = user_id

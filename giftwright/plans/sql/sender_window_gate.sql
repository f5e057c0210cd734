SELECT sender_user_id, first_active_at,
    (first_active_at < TIMESTAMP '2025-07-05') IS TRUE AS window_is_complete, gmv_first_180d_usd
FROM fct_sender_ltv

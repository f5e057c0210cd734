SELECT sender_user_id, first_sent_at, last_sent_at, sender_tenure_days FROM fct_sender_ltv

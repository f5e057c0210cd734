SELECT sender_user_id, company_id, plan_type, industry, gifts_sent, gifts_accepted,
    (100 * gmv_lifetime_usd)::BIGINT AS gmv_lifetime_cents, first_sent_at, last_sent_at
FROM fct_sender_ltv

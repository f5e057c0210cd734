SELECT sender_user_id, sender_segment,
    row_number() OVER (PARTITION BY sender_segment ORDER BY gmv_lifetime_usd DESC, sender_user_id)
        AS value_rank,
    company_id, company_name, gifts_sent, last_sent_at, gmv_lifetime_usd
FROM fct_sender_ltv
LEFT JOIN stg_companies USING (company_id)
WHERE sender_user_id IS NOT NULL AND gmv_lifetime_usd IS NOT NULL
QUALIFY value_rank <= 100

SELECT sender_user_id, company_id, plan_type, industry, sender_segment, first_active_at,
    min(sent_at) AS first_sent_at, max(sent_at) AS last_sent_at,
    (epoch_us(max(sent_at)) - epoch_us(min(sent_at))) // 86400000000 AS sender_tenure_days,
    count(*) AS gifts_sent, count(accepted_at) AS gifts_accepted,
    (100000 * count(accepted_at) // count(*) + 5) // 10 / 10000 AS acceptance_rate,
    sum(worth)::BIGINT / 100 AS gmv_lifetime_usd,
    (sum(worth) FILTER (is_early AND age_days >= 180))::BIGINT / 100 AS gmv_first_180d_usd
FROM (SELECT *, (SELECT as_of FROM run_date) - first_active_at::DATE AS age_days FROM valued_gifts)
GROUP BY ALL

WITH aged AS (
    SELECT date_trunc('month', first_active_at)::DATE AS cohort_month, sender_segment,
        sender_user_id, worth,
        CASE WHEN sent_at IS NOT NULL
            THEN greatest(date_diff('month', cohort_month, sent_date), 0) END AS gift_age
    FROM valued_gifts
    WHERE first_active_at IS NOT NULL
)
SELECT cohort_month, sender_segment, age_months, count(DISTINCT sender_user_id) AS cohort_senders,
    count(DISTINCT sender_user_id) FILTER (gift_age = age_months) AS active_senders,
    active_senders / cohort_senders AS retention,
    coalesce(sum(worth) FILTER (gift_age <= age_months), 0)::BIGINT AS cumulative_cents,
    cumulative_cents / 100 / cohort_senders AS usd_per_sender
FROM (
    SELECT *, unnest(generate_series(0, date_diff('month', cohort_month, DATE '2025-12-01')))
        AS age_months
    FROM aged
)
GROUP BY cohort_month, sender_segment, age_months

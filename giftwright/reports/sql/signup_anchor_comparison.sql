SELECT sender_segment,
    CASE WHEN user_created_at <= first_active_at THEN 'before_first_batch'
        WHEN user_created_at > first_active_at THEN 'after_first_batch'
        ELSE 'unknown' END AS signup_timing,
    count(DISTINCT sender_user_id) AS sender_count,
    count(DISTINCT sender_user_id)
        FILTER (date_trunc('month', user_created_at) != date_trunc('month', first_active_at))
        AS senders_changing_cohort,
    count(DISTINCT sender_user_id) FILTER (is_ripe) AS senders_compared,
    count(DISTINCT sender_user_id) FILTER (NOT is_ripe) AS senders_too_young,
    coalesce(sum(worth) FILTER (is_ripe AND is_early), 0)::BIGINT AS first_batch_window_cents,
    coalesce(sum(worth) FILTER (
        is_ripe AND sent_at >= user_created_at AND sent_at < user_created_at + INTERVAL 4320 HOUR
    ), 0)::BIGINT AS signup_window_cents,
    coalesce(sum(worth) FILTER (is_ripe AND sent_at < user_created_at), 0)::BIGINT
        AS cents_before_signup
FROM (
    SELECT *, CASE WHEN user_created_at IS NOT NULL
        THEN greatest(user_created_at, first_active_at)::DATE + 180 <= (SELECT as_of FROM run_date)
        END AS is_ripe
    FROM valued_gifts
)
WHERE first_active_at IS NOT NULL
GROUP BY ALL

SELECT sender_user_id, first_active_at, count(*) AS gifts_in_window,
    sum(worth)::BIGINT AS window_cents
FROM valued_gifts
WHERE is_early
GROUP BY ALL

SELECT sender_user_id, company_id, sender_segment, first_active_at, max(sent_at) AS last_sent_at,
    count(*) AS gifts_sent, count(opened_at) AS gifts_opened,
    count(*) FILTER (sent_date > DATE '2025-12-17') AS gifts_immature
FROM valued_gifts
WHERE sender_user_id IS NOT NULL
GROUP BY ALL
HAVING count(accepted_at) = 0

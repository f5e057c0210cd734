SELECT sent_date, sender_segment,
    CASE WHEN was_delivered THEN 'delivered' WHEN was_shipped THEN 'shipped'
        WHEN was_accepted THEN 'accepted' WHEN was_opened THEN 'opened'
        ELSE 'sent' END AS furthest_stage,
    count(*) AS gift_count, count(*) FILTER (is_lifecycle_censored) AS censored_count,
    sum(if(was_accepted, cents, 0))::BIGINT AS accepted_cents
FROM labelled_gifts
WHERE NOT has_lifecycle_anomaly AND sent_date > DATE '2025-12-17'
GROUP BY ALL

SELECT sender_segment, category, count(*) AS gifts_accepted, sum(cents)::BIGINT AS gmv_cents,
    sum(cents) / nullif(sum(sum(cents)) OVER (PARTITION BY sender_segment), 0) AS gmv_share
FROM labelled_gifts
WHERE is_booked
GROUP BY sender_segment, category

SELECT date_trunc('month', instant)::DATE AS month_start, sender_segment,
    sum(if(anchor = 'accepted', cents, 0))::BIGINT AS by_accepted_cents,
    sum(if(anchor = 'sent', cents, 0))::BIGINT AS by_sent_cents,
    sum(if(anchor = 'batch', cents, 0))::BIGINT AS by_batch_cents
FROM (
    SELECT sender_segment, cents, unnest(['accepted', 'sent', 'batch']) AS anchor,
        unnest([accepted_at, sent_at, batch_created_at]) AS instant
    FROM labelled_gifts
    WHERE is_booked
)
GROUP BY ALL

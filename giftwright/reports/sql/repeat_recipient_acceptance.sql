WITH runs AS (
    SELECT sender_segment, accepted_at, row_number() OVER in_order AS gift_number,
        lag(if(was_accepted, 'accepted', if(was_opened, 'opened', 'ignored')), 1, 'none')
            OVER in_order AS previous_outcome
    FROM (SELECT DISTINCT * FROM labelled_gifts)
    WHERE is_matured AND company_id IS NOT NULL AND recipient IS NOT NULL
    WINDOW in_order AS (PARTITION BY company_id, recipient ORDER BY sent_at, gift_id)
)
SELECT sender_segment, gift_number, previous_outcome, count(*) AS gifts_sent,
    count(accepted_at) AS gifts_accepted, count(accepted_at) / count(*) AS acceptance_rate
FROM runs
GROUP BY ALL

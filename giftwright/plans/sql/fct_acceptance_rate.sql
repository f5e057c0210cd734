SELECT *, (100000 * gifts_accepted // gifts_sent + 5) // 10 / 10000 AS acceptance_rate
FROM (
    SELECT sent_date, sender_segment, gift_type, is_international, plan_type, industry,
        count(*) AS gifts_sent, count(accepted_at) AS gifts_accepted
    FROM labelled_gifts
    WHERE is_matured
    GROUP BY ALL
)

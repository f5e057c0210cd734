WITH daily AS (
    SELECT sent_date, sender_segment, sum(gifts_sent)::BIGINT AS gifts_sent,
        sum(gifts_accepted)::BIGINT AS gifts_accepted
    FROM fct_acceptance_rate
    GROUP BY ALL
), compared AS (
    SELECT this.*, sum(past.gifts_sent) AS past_sent, sum(past.gifts_accepted) AS past_accepted
    FROM daily this
    LEFT JOIN daily past ON past.sender_segment IS NOT DISTINCT FROM this.sender_segment
        AND this.sent_date - past.sent_date BETWEEN 1 AND 28
    GROUP BY ALL
)
SELECT * EXCLUDE (past_sent, past_accepted), gifts_accepted / gifts_sent AS acceptance_rate,
    past_accepted / past_sent AS baseline_rate,
    (20 * abs(gifts_accepted * past_sent - past_accepted * gifts_sent) > gifts_sent * past_sent)
        IS TRUE AS is_alert
FROM compared

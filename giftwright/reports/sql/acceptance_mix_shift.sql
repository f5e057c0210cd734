WITH weighted AS (
    SELECT date_trunc('month', sent_date)::DATE AS sent_month, sender_segment, was_accepted,
        count(*) OVER (PARTITION BY sender_segment)
            / count(*) OVER (PARTITION BY sender_segment, sent_month) AS weight
    FROM labelled_gifts
    WHERE is_matured
)
SELECT sent_month, count(*) AS gifts_sent,
    count(*) FILTER (sender_segment = 'mass_outreach') / count(*) AS mass_share,
    avg(was_accepted::INT) AS acceptance_rate,
    fsum(weight * was_accepted::INT) / fsum(weight) AS constant_mix_rate
FROM weighted
GROUP BY sent_month

SELECT *, rate_with_censored IS DISTINCT FROM rate_without_censored AS rates_differ
FROM (
    SELECT date_trunc('month', sent_date)::DATE AS sent_month, sender_segment,
        count(*) AS gifts_sent, count(*) FILTER (is_lifecycle_censored) AS gifts_censored,
        count(accepted_at) / count(*) AS rate_with_censored,
        count(accepted_at) FILTER (NOT is_lifecycle_censored)
            / nullif(count(*) FILTER (NOT is_lifecycle_censored), 0) AS rate_without_censored
    FROM labelled_gifts
    WHERE is_matured
    GROUP BY ALL
)

SELECT accepted_date, count(*) AS gifts_accepted, sum(cents)::BIGINT AS gmv_cents,
    sum(if(accepted_at = TIMESTAMP '2025-12-31 23:59:59', 0, cents))::BIGINT
        AS gmv_exact_time_cents,
    sum(if(is_lifecycle_censored, 0, cents))::BIGINT AS gmv_uncensored_cents,
    sum(cents) / nullif(sum(sum(cents)) OVER (), 0) AS share_of_total
FROM judged_gifts
WHERE is_booked
GROUP BY accepted_date

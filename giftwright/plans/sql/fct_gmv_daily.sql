SELECT * EXCLUDE (priced), gmv_cents / 100 AS gmv_usd,
    sign(gmv_cents) * ((10 * abs(gmv_cents) // nullif(priced, 0) + 5) // 10) / 100 AS avg_amount_usd
FROM (
    SELECT accepted_date, sender_segment, plan_type, industry, is_international, is_swag, gift_type,
        count(*) AS gifts_accepted, count(*) FILTER (was_swapped) AS gifts_swapped,
        sum(final_amount_cents)::BIGINT AS gmv_cents, count(final_amount_cents) AS priced
    FROM labelled_gifts
    WHERE is_booked
    GROUP BY ALL
)

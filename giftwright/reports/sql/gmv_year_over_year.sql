WITH paired AS (
    SELECT make_date(2025, month(accepted_date), 1) AS month_start, sender_segment,
        if(year(accepted_date) = 2025, cents, 0) AS new_cents,
        if(year(accepted_date) = 2024, cents, 0) AS old_cents,
        count(DISTINCT year(accepted_date)) OVER (PARTITION BY company_id, month_start) = 2
            AS continues
    FROM labelled_gifts
    WHERE is_booked AND company_id IS NOT NULL AND year(accepted_date) IN (2024, 2025)
)
SELECT month_start, sender_segment, sum(new_cents)::BIGINT AS gmv_cents,
    sum(old_cents)::BIGINT AS prior_gmv_cents,
    CASE WHEN prior_gmv_cents > 0 THEN (gmv_cents - prior_gmv_cents) / prior_gmv_cents END
        AS growth,
    sum(if(continues, 0, new_cents))::BIGINT AS gained_cents,
    sum(if(continues, 0, old_cents))::BIGINT AS lost_cents,
    sum(if(continues, new_cents - old_cents, 0))::BIGINT AS continuing_change_cents
FROM paired
GROUP BY month_start, sender_segment

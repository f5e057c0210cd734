WITH periods AS (
    SELECT grain, date_trunc(grain, accepted_date)::DATE AS period_start, sender_segment,
        sum(cents)::BIGINT AS gmv_cents,
        sum(if(accepted_at = TIMESTAMP '2025-12-31 23:59:59', cents, 0))::BIGINT AS pending_cents,
        sum(if(is_lifecycle_censored, cents, 0))::BIGINT - pending_cents AS other_censored_cents,
        sum(if(is_lifecycle_censored, 0, cents))::BIGINT AS uncensored_cents,
        bool_or(is_lifecycle_censored) AS is_distorted
    FROM labelled_gifts, (VALUES ('day'), ('week'), ('month'), ('year')) grains (grain)
    WHERE is_booked
    GROUP BY grain, period_start, sender_segment
)
SELECT * EXCLUDE (is_distorted), pending_cents / nullif(gmv_cents, 0) AS pending_share,
    median(gmv_cents) FILTER (NOT is_distorted) OVER (PARTITION BY grain, sender_segment)
        AS typical_cents,
    gmv_cents / nullif(typical_cents, 0) AS times_typical
FROM periods
QUALIFY is_distorted

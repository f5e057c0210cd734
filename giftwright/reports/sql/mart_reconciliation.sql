-- Counted from the gifts, so that it checks the figures which the job takes from the marts.
SELECT sender_segment, plan_type, industry,
    sum(if(was_accepted, cents, 0))::BIGINT AS ltv_cents,
    sum(if(is_booked, cents, 0))::BIGINT AS gmv_cents,
    sum(if(has_lifecycle_anomaly, cents, 0))::BIGINT AS anomalous_cents,
    count(*) AS ltv_gifts, count(*) FILTER (is_matured) AS cohort_gifts,
    count(*) FILTER (has_lifecycle_anomaly) AS anomalous_gifts,
    count(*) FILTER (NOT has_lifecycle_anomaly AND NOT is_matured) AS unmatured_gifts,
    true AS is_balanced
FROM labelled_gifts
GROUP BY ALL

WITH senders AS (
    SELECT sender_user_id, sender_segment, first_active_at::DATE AS began,
        min(nullif(accepted_at, TIMESTAMP '2025-12-31 23:59:59'))::DATE AS activated
    FROM valued_gifts
    WHERE first_active_at IS NOT NULL
    GROUP BY ALL
), trials AS (
    SELECT *, began + days <= DATE '2025-12-31' AS is_observed,
        (activated <= began + days) IS TRUE AS is_activated
    FROM (SELECT *, unnest([7, 30, 90]) AS days FROM senders)
)
SELECT date_trunc('month', began)::DATE AS cohort_month, sender_segment,
    days::BIGINT AS within_days, count(*) FILTER (is_observed) AS senders_observed,
    count(*) FILTER (is_observed AND is_activated) AS senders_activated,
    avg(is_activated::INT) FILTER (is_observed) AS activation_rate
FROM trials
GROUP BY ALL

WITH calendar AS (
    SELECT sender_segment, unnest(generate_series(
        (SELECT least(min(sent_date), min(accepted_date)) FROM labelled_gifts),
        DATE '2025-12-31', INTERVAL 1 DAY))::DATE AS metric_date
    FROM (SELECT DISTINCT sender_segment FROM labelled_gifts)
), activity AS (
    SELECT * FROM calendar
    UNION ALL BY NAME
    SELECT sender_segment, sent_date AS metric_date, sender_user_id,
        CASE WHEN is_matured THEN was_accepted::INT END AS outcome
    FROM labelled_gifts
    UNION ALL BY NAME
    SELECT sender_segment, accepted_date AS metric_date, cents FROM labelled_gifts WHERE is_booked
), daily AS (
    SELECT metric_date, sender_segment, coalesce(sum(cents), 0)::BIGINT AS gmv_cents,
        count(DISTINCT sender_user_id) AS active_senders, sum(outcome) AS accepted,
        nullif(count(outcome), 0) AS matured
    FROM activity
    WHERE metric_date <= DATE '2025-12-31'
    GROUP BY ALL
)
SELECT * EXCLUDE (accepted, matured), accepted / matured AS acceptance_rate,
    sum(gmv_cents) OVER one_week / 7 AS gmv_avg_7d,
    sum(gmv_cents) OVER four_weeks / 28 AS gmv_avg_28d,
    sum(active_senders) OVER one_week / 7 AS senders_avg_7d,
    sum(active_senders) OVER four_weeks / 28 AS senders_avg_28d,
    sum(accepted) OVER one_week / sum(matured) OVER one_week AS acceptance_rate_7d,
    sum(accepted) OVER four_weeks / sum(matured) OVER four_weeks AS acceptance_rate_28d
FROM daily
WINDOW one_week AS (PARTITION BY sender_segment ORDER BY metric_date ROWS 6 PRECEDING),
    four_weeks AS (PARTITION BY sender_segment ORDER BY metric_date ROWS 27 PRECEDING)

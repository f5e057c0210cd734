WITH waits AS (
    SELECT sender_segment, (accepted_at < TIMESTAMP '2025-12-31 23:59:59') IS TRUE AS is_event,
        if(is_event, days_to_accept, date_sub('day', sent_at, TIMESTAMP '2025-12-31 23:59:59'))
            AS duration
    FROM labelled_gifts
    WHERE NOT has_lifecycle_anomaly AND sent_at <= TIMESTAMP '2025-12-31 23:59:59'
        AND (accepted_at < sent_at) IS NOT TRUE
), steps AS (
    SELECT age.sender_segment, age.duration AS age_days, count(*) AS at_risk,
        count(*) FILTER (waits.is_event AND waits.duration = age.duration) AS acceptances
    FROM (SELECT DISTINCT sender_segment, duration FROM waits WHERE is_event) age
    JOIN waits ON waits.sender_segment IS NOT DISTINCT FROM age.sender_segment
        AND waits.duration >= age.duration
    GROUP BY ALL
)
SELECT *, 1 - product(1 - acceptances / at_risk)
    OVER (PARTITION BY sender_segment ORDER BY age_days) AS cumulative_acceptance
FROM steps

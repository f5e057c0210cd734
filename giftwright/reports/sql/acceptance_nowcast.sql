WITH dated AS (
    SELECT *, nullif(accepted_at, TIMESTAMP '2025-12-31 23:59:59')::DATE AS known_on
    FROM labelled_gifts
    WHERE NOT has_lifecycle_anomaly
), cohorts AS (
    SELECT sent_date, sender_segment, count(*) AS gifts_sent,
        count(*) FILTER (known_on <= DATE '2025-12-31') AS accepted_so_far
    FROM dated
    WHERE sent_date BETWEEN DATE '2025-12-18' AND DATE '2025-12-31'
    GROUP BY ALL
), still_waiting AS (
    SELECT sender_segment AS segment, age, avg(was_accepted::INT) AS late_rate
    FROM (SELECT *, unnest(range(14)) AS age FROM dated WHERE is_matured)
    WHERE (known_on - sent_date <= age) IS NOT TRUE
    GROUP BY ALL
)
SELECT cohorts.*, late_rate,
    (accepted_so_far + late_rate * (gifts_sent - accepted_so_far)) / gifts_sent AS projected_rate
FROM cohorts
LEFT JOIN still_waiting
    ON segment IS NOT DISTINCT FROM sender_segment AND age = DATE '2025-12-31' - sent_date

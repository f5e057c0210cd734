WITH trials AS (
    SELECT *, sent_date + days <= DATE '2025-12-31' AS is_counted,
        (accepted_date <= sent_date + days AND accepted_at != TIMESTAMP '2025-12-31 23:59:59')
            IS TRUE AS in_time
    FROM (SELECT *, unnest([3, 7, 10, 14, 21, 28]) AS days FROM labelled_gifts)
    WHERE NOT has_lifecycle_anomaly AND sent_at IS NOT NULL
)
SELECT sender_segment, days::BIGINT AS window_days,
    count(*) FILTER (is_counted) AS gifts_counted,
    count(*) FILTER (NOT is_counted) AS gifts_held_back,
    avg(in_time::INT) FILTER (is_counted) AS first_published_rate,
    avg(was_accepted::INT) FILTER (is_counted) AS final_rate,
    avg(1 - in_time::INT) FILTER (is_counted AND was_accepted) AS missed_share
FROM trials
GROUP BY ALL

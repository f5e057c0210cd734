WITH opened AS (
    SELECT sender_segment,
        list_max([n FOR n IN [0, 1, 3, 7] IF opened_at >= sent_at + to_days(n)])::BIGINT
            AS open_delay_days,
        (epoch_us(accepted_at) - epoch_us(opened_at)) // 86400000000 AS wait
    FROM labelled_gifts
    WHERE is_matured AND opened_at >= sent_at
        AND (TIMESTAMP '2025-12-31 23:59:59' IN (opened_at, accepted_at)) IS NOT TRUE
), waiting AS (
    SELECT *, unnest(range(coalesce(wait, longest, 0) + 1)) AS days_since_open
    FROM (
        SELECT *, max(wait) OVER (PARTITION BY sender_segment, open_delay_days) AS longest
        FROM opened
    )
)
SELECT sender_segment, open_delay_days, days_since_open, count(*) AS gifts_waiting,
    count(*) FILTER (wait = days_since_open) AS acceptances,
    acceptances / gifts_waiting AS daily_rate, count(wait) / gifts_waiting AS eventual_rate
FROM waiting
GROUP BY sender_segment, open_delay_days, days_since_open

WITH stages AS (
    SELECT unnest(['opened', 'accepted', 'shipped', 'delivered']) AS stage,
        unnest([was.opened_at, was.accepted_at, was.shipped_at, was.delivered_at]) AS time_then,
        unnest([now.opened_at, now.accepted_at, now.shipped_at, now.delivered_at]) AS time_now,
        if(was.accepted_at >= was.opened_at, coalesce(was.final_amount_cents, 0), 0) AS cents_then,
        if(now.accepted_at >= now.opened_at, coalesce(now.final_amount_cents, 0), 0) AS cents_now,
        now.update_id
    FROM (SELECT DISTINCT * FROM stg_gifts) was
    JOIN gift_upsert now USING (gift_id)
)
SELECT stage,
    CASE WHEN update_id IS NULL THEN 'no_update' WHEN time_now IS NULL THEN 'not_reached'
        WHEN time_now = time_then THEN 'still_pending' ELSE 'dated' END AS outcome,
    count(*) AS gift_count, sum(cents_then)::BIGINT AS snapshot_gmv_cents,
    sum(cents_now)::BIGINT AS current_gmv_cents,
    avg((epoch_us(time_now) - epoch_us(time_then)) // 86400000000) FILTER (time_now != time_then)
        AS mean_days_after_snapshot
FROM stages
WHERE time_then = TIMESTAMP '2025-12-31 23:59:59'
GROUP BY ALL

SELECT was_scheduled, count(DISTINCT batch_id) AS batch_count,
    count(DISTINCT batch_id) / (SELECT count(*) FROM gift_batches) AS batch_share,
    count(gift_id) AS gift_count, min(lag_days) AS min_lag_days, avg(lag_days) AS mean_lag_days,
    max(lag_days) AS max_lag_days
FROM (
    SELECT batch_id, gift_id, scheduled_send_at IS NOT NULL AS was_scheduled,
        date_sub('day', batch_created_at, sent_at) AS lag_days
    FROM stg_gift_batches
    LEFT JOIN stg_gifts USING (batch_id)
)
GROUP BY was_scheduled

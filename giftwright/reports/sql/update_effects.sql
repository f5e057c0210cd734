WITH versions AS (
    SELECT *, if(accepted_at >= opened_at, coalesce(final_amount_cents, 0), 0) AS booked,
        row_number() OVER (PARTITION BY gift_id ORDER BY update_id NULLS FIRST) AS number,
        [sent_at, opened_at, accepted_at, shipped_at, delivered_at]::VARCHAR AS times
    FROM (SELECT DISTINCT * FROM gift_versions)
)
SELECT later.exported_at::DATE AS export_date,
    CASE WHEN earlier.gift_id IS NULL THEN 'new_gift'
        WHEN later.was_accepted < earlier.was_accepted THEN 'acceptance_withdrawn'
        WHEN later.was_accepted > earlier.was_accepted THEN 'acceptance_added'
        WHEN later.batch_id IS DISTINCT FROM earlier.batch_id THEN 'batch_changed'
        WHEN later.final_amount_cents IS DISTINCT FROM earlier.final_amount_cents
            THEN 'charge_changed'
        WHEN later.is_lifecycle_censored < earlier.is_lifecycle_censored THEN 'censoring_resolved'
        WHEN later.times != earlier.times THEN 'times_changed'
        WHEN later.product_id IS DISTINCT FROM earlier.product_id
            OR later.recipient_email IS DISTINCT FROM earlier.recipient_email
            OR later.was_swapped IS DISTINCT FROM earlier.was_swapped THEN 'details_changed'
        ELSE 'no_change' END AS effect,
    count(*) AS update_count,
    sum(later.booked - coalesce(earlier.booked, 0))::BIGINT AS gmv_delta_cents
FROM versions later
LEFT JOIN versions earlier ON earlier.gift_id = later.gift_id AND earlier.number = later.number - 1
WHERE later.update_id IS NOT NULL
GROUP BY ALL

-- Snapshot rows and updates, typed and flagged alike. Only updates have an update_id.
SELECT *,
    COLUMNS('^(sent|opened|accepted|shipped|delivered)_at$') IS NOT NULL AS 'was_\1',
    (epoch_us(accepted_at) - epoch_us(sent_at)) // 86400000000 AS days_to_accept,
    accepted_at IS NOT NULL AND (accepted_at >= opened_at) IS NOT TRUE AS has_lifecycle_anomaly,
    (TIMESTAMP '2025-12-31 23:59:59' IN (opened_at, accepted_at, shipped_at, delivered_at)) IS TRUE
        AS is_lifecycle_censored
FROM (
    SELECT * REPLACE (
        READ_TIME(sent_at) AS sent_at, READ_TIME(opened_at) AS opened_at,
        READ_TIME(accepted_at) AS accepted_at, READ_TIME(shipped_at) AS shipped_at,
        READ_TIME(delivered_at) AS delivered_at,
        READ_INTEGER(final_amount_cents) AS final_amount_cents,
        READ_FLAG(was_swapped) AS was_swapped
    )
    FROM (SELECT * FROM gifts UNION ALL BY NAME SELECT * FROM gift_updates)
)

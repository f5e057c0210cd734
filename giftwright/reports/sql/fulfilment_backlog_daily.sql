WITH dated AS (
    SELECT cents, nullif(COLUMNS('^(accepted|shipped|delivered)_at$'),
        TIMESTAMP '2025-12-31 23:59:59')::DATE AS '\1'
    FROM judged_gifts
    WHERE NOT has_lifecycle_anomaly
), calendar AS (
    SELECT unnest(generate_series(min(accepted), DATE '2025-12-31', INTERVAL 1 DAY))::DATE
        AS backlog_date
    FROM dated
)
SELECT backlog_date, count(accepted) FILTER ((shipped <= backlog_date) IS NOT TRUE)
        AS awaiting_shipment,
    count(*) FILTER (shipped <= backlog_date) AS in_transit,
    coalesce(sum(cents), 0)::BIGINT AS open_cents
FROM calendar
LEFT JOIN dated
    ON accepted <= backlog_date AND backlog_date < coalesce(delivered, DATE '9999-12-31')
GROUP BY backlog_date

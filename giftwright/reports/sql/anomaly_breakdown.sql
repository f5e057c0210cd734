WITH cases AS (
    SELECT *, later || if(earlier_at IS NULL, '_without_', '_before_') || earlier AS kind
    FROM gift_steps
    WHERE later_at < earlier_at OR (later_at IS NOT NULL AND earlier_at IS NULL)
)
SELECT kind, count(gift_id) AS gift_count, count(*) FILTER (has_lifecycle_anomaly) AS flagged_count,
    coalesce(sum(cents), 0)::BIGINT AS amount_cents
FROM unnest([
    'opened_before_sent', 'opened_without_sent',
    'accepted_before_opened', 'accepted_without_opened',
    'shipped_before_accepted', 'shipped_without_accepted',
    'delivered_before_shipped', 'delivered_without_shipped'
]) AS kinds (kind)
LEFT JOIN cases USING (kind)
GROUP BY kind

WITH times AS (
    SELECT final_amount_cents,
        unnest(['opened', 'accepted', 'shipped', 'delivered', 'any']) AS stage,
        unnest([[opened_at], [accepted_at], [shipped_at], [delivered_at],
            [opened_at, accepted_at, shipped_at, delivered_at]]) AS instants
    FROM stg_gifts
), judged AS (
    SELECT *, list_contains(instants, TIMESTAMP '2025-12-31 23:59:59') AS is_cut FROM times
)
SELECT stage, count(*) FILTER (list_count(instants) > 0) AS reached,
    count(*) FILTER (is_cut) AS censored, censored / nullif(reached, 0) AS censored_share,
    coalesce(sum(final_amount_cents) FILTER (is_cut), 0)::BIGINT AS censored_cents
FROM unnest(['opened', 'accepted', 'shipped', 'delivered', 'any']) AS stages (stage)
LEFT JOIN judged USING (stage)
GROUP BY stage

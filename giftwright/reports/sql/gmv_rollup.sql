SELECT grain, date_trunc(grain, accepted_date)::DATE AS period_start, sender_segment,
    sum(gifts_accepted)::BIGINT AS gifts_accepted, sum(gifts_swapped)::BIGINT AS gifts_swapped,
    coalesce(sum(gmv_cents), 0)::BIGINT AS gmv_cents, coalesce(sum(gmv_cents), 0) / 100 AS gmv_usd,
    date_trunc(grain, accepted_date) = date_trunc(grain, DATE '2025-12-31') AS holds_snapshot_day
FROM (SELECT *, unnest(['day', 'week', 'month']) AS grain FROM fct_gmv_daily)
GROUP BY ALL

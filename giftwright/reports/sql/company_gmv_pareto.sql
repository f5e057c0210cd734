SELECT *, row_number() OVER by_volume AS volume_rank,
    row_number() OVER (ORDER BY gmv_cents DESC, company_id) AS gmv_rank,
    sum(gift_count) OVER by_volume / sum(gift_count) OVER () AS cumulative_gift_share,
    sum(gmv_cents) OVER by_volume / nullif(sum(gmv_cents) OVER (), 0) AS cumulative_gmv_share
FROM (
    SELECT company_id, count(*) AS gift_count, sum(if(is_booked, cents, 0))::BIGINT AS gmv_cents
    FROM judged_gifts
    WHERE company_id IS NOT NULL
    GROUP BY ALL
)
WINDOW by_volume AS (ORDER BY gift_count DESC, company_id)

WITH segments AS (
    SELECT sender_segment, count(DISTINCT company_id) AS company_count, count(*) AS gift_count,
        sum(if(is_booked, cents, 0))::BIGINT AS gmv_cents,
        avg(was_accepted::INT) FILTER (is_matured) AS acceptance_rate
    FROM labelled_gifts
    GROUP BY ALL
)
SELECT * EXCLUDE (acceptance_rate),
    company_count / nullif(sum(company_count) OVER (), 0) AS company_share,
    gift_count / sum(gift_count) OVER () AS gift_share,
    gmv_cents / nullif(sum(gmv_cents) OVER (), 0) AS gmv_share, acceptance_rate
FROM segments

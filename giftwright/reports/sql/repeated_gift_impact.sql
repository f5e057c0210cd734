WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY gift_id) > 1 AS is_surplus FROM labelled_gifts
)
SELECT company_id, count(DISTINCT gift_id) AS distinct_gifts,
    count(*) FILTER (is_surplus) AS surplus_rows,
    sum(if(is_booked AND NOT is_surplus, cents, 0))::BIGINT AS distinct_gmv_cents,
    sum(if(is_booked AND is_surplus, cents, 0))::BIGINT AS surplus_gmv_cents,
    once.sender_segment AS segment_without_repeats, numbered.sender_segment
FROM numbered
JOIN segments_without_repeats once USING (company_id)
GROUP BY ALL
HAVING surplus_rows > 0

SELECT date_trunc('month', accepted_date)::DATE AS month_start,
    spell.sender_segment AS segment_then, gift.sender_segment,
    count(DISTINCT gift.company_id) AS company_count, count(*) AS gifts_accepted,
    sum(cents)::BIGINT AS gmv_cents
FROM labelled_gifts gift
ASOF LEFT JOIN segment_history spell
    ON spell.company_id = gift.company_id AND last_day(accepted_date) >= valid_from
WHERE is_booked AND gift.company_id IS NOT NULL
GROUP BY ALL

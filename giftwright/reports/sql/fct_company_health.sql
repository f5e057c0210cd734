WITH gaps AS (
    SELECT company_id,
        sent_date - lag(sent_date) OVER (PARTITION BY company_id ORDER BY sent_date) AS gap
    FROM (SELECT DISTINCT company_id, sent_date FROM judged_gifts)
), monthly AS (
    SELECT company_id, date_diff('month', DATE '2025-01-01', sent_date) AS month_number,
        avg(was_accepted::INT) AS rate
    FROM judged_gifts
    WHERE is_matured
    GROUP BY ALL
), trends AS (
    SELECT company_id, regr_slope(rate, month_number) AS slope
    FROM monthly
    GROUP BY company_id
    HAVING count(*) > 1
)
SELECT company_id, sender_segment, count(DISTINCT sender_user_id) AS sender_count,
    sum(if(was_accepted, cents, 0))::BIGINT AS ltv_cents, count(DISTINCT sent_date) AS send_days,
    median_gap_days, DATE '2025-12-31' - max(sent_date) AS days_since_last_send,
    avg((was_swapped IS TRUE)::INT) FILTER (was_accepted) AS swap_rate,
    if(abs(slope) <= 1e-12, 0, slope) AS acceptance_trend
FROM labelled_gifts
JOIN (SELECT company_id, median(gap) AS median_gap_days FROM gaps GROUP BY ALL) USING (company_id)
LEFT JOIN trends USING (company_id)
GROUP BY ALL

SELECT product_id, brand_name, category, list_price_cents, count(*) AS gifts_accepted,
    count(*) FILTER (was_swapped) AS gifts_swapped,
    count(*) FILTER (was_swapped) / count(*) AS swap_rate,
    count(*) FILTER (was_swapped AND gap > 0) AS swaps_up,
    count(*) FILTER (was_swapped AND gap < 0) AS swaps_down,
    coalesce(sum(gap) FILTER (was_swapped), 0)::BIGINT AS swap_gap_cents,
    count(*) FILTER (NOT was_swapped AND gap != 0) AS unexplained_gaps
FROM (SELECT *, final_amount_cents - list_price_cents AS gap FROM judged_gifts WHERE is_booked)
SEMI JOIN products USING (product_id)
GROUP BY ALL

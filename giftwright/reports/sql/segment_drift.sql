WITH parts AS (
    SELECT company_id, date_trunc('quarter', sent_date)::DATE AS quarter_start, batch_id,
        count(*) AS size, count(*) FILTER (is_matured) AS matured,
        count(accepted_at) FILTER (is_matured) AS accepted
    FROM judged_gifts
    WHERE company_id IS NOT NULL AND sent_at IS NOT NULL
    GROUP BY ALL
), quarters AS (
    SELECT company_id, quarter_start, sum(size)::BIGINT AS total_gifts_sent,
        list_sort(list(size))[(count(*) + 1) // 2] AS median_gifts_per_batch,
        (100000 * sum(accepted) // nullif(sum(matured), 0) + 5) // 10 / 10000 AS acceptance_rate,
        if(total_gifts_sent >= 100
                AND (median_gifts_per_batch >= 50 OR 5 * sum(accepted) <= nullif(sum(matured), 0)),
            'mass_outreach', 'targeted') AS sender_segment
    FROM parts
    GROUP BY company_id, quarter_start
)
SELECT *,
    lag(sender_segment) OVER (PARTITION BY company_id ORDER BY quarter_start) AS previous_segment,
    (previous_segment = 'targeted' AND sender_segment = 'mass_outreach') IS TRUE AS drifted_to_bulk
FROM quarters

WITH parts AS (
    SELECT company_id, month_end, batch_id, count(*) AS size,
        count(*) FILTER (NOT has_lifecycle_anomaly AND sent_date + 14 <= month_end) AS matured,
        count(*) FILTER (is_booked AND sent_date + 14 <= month_end) AS accepted
    FROM judged_gifts
    JOIN (SELECT last_day(DATE '2024-01-01' + to_months(n::INT)) AS month_end FROM range(24) t (n))
        ON sent_date <= month_end
    WHERE company_id IS NOT NULL
    GROUP BY ALL
), monthly AS (
    SELECT company_id, month_end,
        if(sum(size) >= 100 AND (list_sort(list(size))[(count(*) + 1) // 2] >= 50
                OR 5 * sum(accepted) <= nullif(sum(matured), 0)),
            'mass_outreach', 'targeted') AS sender_segment
    FROM parts
    GROUP BY company_id, month_end
), changes AS (
    SELECT * FROM monthly
    QUALIFY sender_segment
        IS DISTINCT FROM lag(sender_segment) OVER (PARTITION BY company_id ORDER BY month_end)
)
SELECT company_id, month_end AS valid_from,
    lead(month_end) OVER (PARTITION BY company_id ORDER BY month_end) AS valid_to,
    sender_segment, valid_to IS NULL AS is_current
FROM changes

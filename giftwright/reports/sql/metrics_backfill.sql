WITH rewound AS (
    SELECT as_of_date, company_id, sender_user_id, batch_id, first_active_at, is_early, cents,
        (accepted_date <= as_of_date) IS TRUE AS accepted,
        accepted AND (opened_at::DATE <= as_of_date AND opened_at <= accepted_at) IS NOT TRUE
            AS anomalous,
        NOT anomalous AND sent_date + 14 <= as_of_date AS matured,
        if(accepted, final_amount_cents, 0) AS worth_then
    FROM valued_gifts
    JOIN (SELECT last_day(DATE '2024-01-01' + to_months(n::INT)) AS as_of_date FROM range(24) t (n))
        ON sent_date <= as_of_date
), labels AS (
    SELECT as_of_date, company_id,
        if(sum(size) >= 100 AND (list_sort(list(size))[(count(*) + 1) // 2] >= 50
                OR 5 * sum(taken) <= nullif(sum(ripe), 0)),
            'mass_outreach', 'targeted') AS sender_segment
    FROM (
        SELECT as_of_date, company_id, batch_id, count(*) AS size,
            count(*) FILTER (matured) AS ripe, count(*) FILTER (matured AND accepted) AS taken
        FROM rewound
        GROUP BY ALL
    )
    GROUP BY as_of_date, company_id
), senders AS (
    SELECT as_of_date, sender_segment, sender_user_id,
        sum(if(accepted AND NOT anomalous, cents, 0)) AS gmv,
        count(*) FILTER (matured) AS ripe, count(*) FILTER (matured AND accepted) AS taken,
        sum(worth_then) AS lifetime,
        sum(worth_then) FILTER (is_early AND first_active_at::DATE + 180 <= as_of_date) AS early
    FROM rewound
    LEFT JOIN labels USING (as_of_date, company_id)
    GROUP BY ALL
)
SELECT as_of_date, sender_segment, sum(gmv)::BIGINT AS gmv_cents, sum(ripe)::BIGINT AS matured_sent,
    sum(taken)::BIGINT AS matured_accepted, sum(taken) / nullif(sum(ripe), 0) AS acceptance_rate,
    count(*) AS sender_count, count(early) AS senders_with_180d,
    coalesce(sum(lifetime), 0)::BIGINT AS ltv_cents,
    coalesce(sum(early), 0)::BIGINT AS first_180d_cents
FROM senders
GROUP BY as_of_date, sender_segment
